-- uses: snapshot_days, queue_items
-- The days with a run from 2024-01-15 on or with a queued item, numbered from 1.
SELECT run_date, bool_or(has_run) AS has_run, row_number() OVER (ORDER BY run_date) AS step
FROM (
    SELECT run_date, true AS has_run FROM snapshot_days WHERE run_date >= DATE '2024-01-15'
    UNION ALL
    SELECT run_date, false FROM queue_items
)
GROUP BY run_date
