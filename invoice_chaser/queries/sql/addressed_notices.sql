-- uses: queue_items
-- The outbox without its keys and wording.
SELECT item_id, run_date, document, kind, coalesce(email, 'fallback@example.com') AS recipient
FROM queue_items
WHERE kind IS NOT NULL
