-- uses: clean_snapshots, corrected_ledger
WITH unclosed AS (SELECT *, DATE '2024-01-15' AS run_date FROM corrected_ledger)
SELECT * EXCLUDE (run_date, settled) FROM ({closed_rows})
