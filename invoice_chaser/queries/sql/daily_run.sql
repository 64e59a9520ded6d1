-- uses: corrected_snapshots
WITH invoice_snapshots AS (SELECT * FROM corrected_snapshots),
ledger AS ({close_ledger}),
items AS (SELECT * REPLACE (TIMESTAMP '2024-01-15 18:00:00' AS queued_at) FROM ({worklist_notices})),
notice_ledger AS ({merged_ledger})
SELECT * EXCLUDE (run_date) FROM ({report_rows}) WHERE run_date = DATE '2024-01-15'
