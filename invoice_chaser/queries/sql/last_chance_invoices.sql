-- uses: close_ledger, daily_states
SELECT
    s.document,
    s.supplier_id,
    s.stage,
    CASE s.stage
        WHEN 'awaiting_receipt' THEN 7 - coalesce(max(l.receipt_reminders), 0)
        ELSE 3 - coalesce(max(l.decision_reminders), 0)
    END AS reminders_left
FROM daily_states s LEFT JOIN close_ledger l ON l.document = s.document
WHERE s.run_date = DATE '2024-01-15' AND s.credit AND s.pending
GROUP BY s.document, s.supplier_id, s.stage
HAVING count(*) FILTER (l.closed) = 0 AND reminders_left <= 2
