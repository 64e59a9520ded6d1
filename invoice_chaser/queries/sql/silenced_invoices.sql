-- uses: close_ledger, daily_states
SELECT
    s.document,
    s.supplier_id,
    s.stage,
    CASE
        WHEN max(l.decision_reminders) >= 3 THEN 'tacit_acceptance'
        WHEN max(l.receipt_reminders) >= 7 THEN 'reminders_exhausted'
        WHEN bool_or(l.receipt_reminders = 0 AND l.decision_reminders = 0) THEN 'terminal_notice'
        ELSE 'other'
    END AS reason,
    max(l.updated_at) AS last_notice_at
FROM daily_states s JOIN close_ledger l USING (document)
WHERE s.run_date = DATE '2024-01-15' AND s.credit AND (s.pending OR s.stage = 'error') AND l.closed
GROUP BY s.document, s.supplier_id, s.stage
