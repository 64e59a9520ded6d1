-- The clean rows of the delivery log that name an item, an address and a known outcome.
SELECT *
FROM (
    SELECT event_id, item_id, lower(trim(address, ' ')) AS address, lower(trim(outcome, ' ')) AS outcome, logged_at
    FROM delivery_log
)
WHERE item_id IS NOT NULL AND address <> '' AND outcome IN ('delivered', 'deferred', 'bounced')
