-- uses: clean_snapshots
SELECT
    run_date,
    count(*) AS rows_before,
    count(*) FILTER (run_date > DATE '2023-12-15') AS rows_after,
    run_date <= DATE '2023-12-15' AS expired
FROM clean_snapshots
GROUP BY run_date
