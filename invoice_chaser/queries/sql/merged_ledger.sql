-- The table `ledger` after the notices in the table `items`; the including statement defines both.
WITH counted AS (
    SELECT *
    FROM items
    WHERE kind IN ('receipt_reminder', 'decision_reminder')
    QUALIFY row_number() OVER (
        PARTITION BY document, run_date ORDER BY route, email, order_ref, ack, receipt, acceptance, claim, queued_at
    ) = 1
),
latest AS (
    SELECT
        document, order_ref, email, ack, receipt, acceptance, claim, route, queued_at,
        (count(*) FILTER (kind = 'receipt_reminder') OVER (PARTITION BY document))::INTEGER AS receipts,
        (count(*) FILTER (kind = 'decision_reminder') OVER (PARTITION BY document))::INTEGER AS decisions
    FROM counted
    QUALIFY run_date = max(run_date) OVER (PARTITION BY document)
)
SELECT * FROM ledger l WHERE NOT EXISTS (SELECT 1 FROM latest r WHERE r.document = l.document)
UNION ALL
SELECT
    r.* EXCLUDE (receipts, decisions),
    coalesce(l.closed, false),
    coalesce(l.receipt_reminders, 0) + r.receipts,
    coalesce(l.decision_reminders, 0) + r.decisions
FROM latest r LEFT JOIN ledger l ON l.document = r.document
UNION ALL
SELECT document, order_ref, email, ack, receipt, acceptance, claim, route, queued_at, true, 0, 0
FROM items
WHERE kind IN ('ack_error', 'receipt_error', 'manual')
