-- uses: corrected_snapshots
SELECT
    inserted_at::DATE AS run_date,
    count(*) AS snapshot_rows,
    count(DISTINCT nullif(trim(document, ' '), '')) AS documents,
    max(inserted_at) AS last_inserted_at
FROM corrected_snapshots
GROUP BY run_date
