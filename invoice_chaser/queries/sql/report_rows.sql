-- uses: clean_ledger, clean_snapshots
-- The report of every snapshot day.
SELECT
    s.run_date, s.document, s.order_ref, s.supplier_id, s.supplier_name,
    strftime(s.document_date, '%Y/%m/%d') || ' ' || s.document_time AS document_datetime,
    coalesce(strftime(l.updated_at, '%m/%d/%Y %H:%M:%S'), 'No procesado') AS processed_at,
    coalesce(l.route, 6) AS route,
    s.ack, s.receipt, s.acceptance, s.claim,
    coalesce(l.receipt_reminders, 0) AS receipt_reminders,
    coalesce(l.decision_reminders, 0) AS decision_reminders
FROM clean_snapshots s
LEFT JOIN clean_ledger l ON l.document = s.document AND l.order_ref = s.order_ref AND l.updated_at::DATE = s.run_date
WHERE s.credit AND (s.pending OR s.stage = 'error')
