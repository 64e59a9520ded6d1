-- uses: clean_snapshots, close_ledger
-- The run day's credit rows of invoices that are still followed up.
SELECT *
FROM clean_snapshots s
WHERE run_date = DATE '2024-01-15' AND credit AND document IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM close_ledger l WHERE l.closed AND l.document = s.document)
