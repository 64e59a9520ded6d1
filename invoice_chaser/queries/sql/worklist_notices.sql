-- uses: build_worklist
-- The worklist as items queued by the morning run, with the kind of each one's notice.
SELECT
    *,
    TIMESTAMP '2024-01-15 08:00:00' AS queued_at,
    DATE '2024-01-15' AS run_date,
    CASE
        WHEN document IS NULL THEN NULL
        WHEN route = 4 AND ack = 'e' THEN 'ack_error'
        WHEN route = 4 AND receipt = 'e' THEN 'receipt_error'
        WHEN ack IN ('a', 'p') AND receipt = '.' THEN 'receipt_reminder'
        WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') THEN 'decision_reminder'
        WHEN ack IN ('a', 'p') THEN NULL
        ELSE 'manual'
    END AS kind
FROM build_worklist
