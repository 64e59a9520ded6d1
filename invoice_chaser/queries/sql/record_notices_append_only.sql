-- uses: clean_ledger, queue_items
SELECT * FROM clean_ledger
UNION ALL
SELECT
    document, order_ref, email, ack, receipt, acceptance, claim, route, queued_at,
    kind IN ('ack_error', 'receipt_error', 'manual'),
    (kind = 'receipt_reminder')::INTEGER,
    (kind = 'decision_reminder')::INTEGER
FROM queue_items
WHERE kind IS NOT NULL
