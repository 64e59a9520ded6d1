-- uses: clean_snapshots
-- The days with snapshot rows, each with its neighbours.
SELECT
    run_date,
    lag(run_date) OVER (ORDER BY run_date) AS previous_day,
    lead(run_date) OVER (ORDER BY run_date) AS next_day
FROM (SELECT DISTINCT run_date FROM clean_snapshots)
