-- uses: clean_snapshots, extended_snapshots
WITH sent AS (
    WITH invoice_snapshots AS (SELECT * FROM extended_snapshots)
    SELECT * FROM ({series_notices})
)
SELECT run_date, outcome, count(*) AS row_count, count(DISTINCT document) AS documents
FROM (
    SELECT run_date, document, kind AS outcome FROM sent
    UNION ALL
    SELECT run_date, document, 'no_earlier_ledger' FROM clean_snapshots WHERE run_date < DATE '2024-01-15'
)
GROUP BY run_date, outcome
