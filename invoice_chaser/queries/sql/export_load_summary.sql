-- uses: clean_export
WITH invoice_snapshots AS (SELECT * FROM clean_export)
SELECT
    CASE
        WHEN document_date IS NULL THEN 'quarantined'
        WHEN document_date < DATE '2023-12-16' THEN 'too_old'
        WHEN document_date > DATE '2024-01-15' THEN 'too_new'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS export_rows,
    count(DISTINCT document) AS documents,
    count(*) FILTER (credit AND (pending OR stage = 'error')) AS rows_needing_action
FROM ({clean_snapshots})
GROUP BY outcome
