-- uses: daily_states
-- Pairs of successive credit states.
SELECT
    document,
    supplier_id,
    stage AS from_stage,
    lead(stage) OVER timeline AS to_stage,
    lead(run_date) OVER timeline - run_date AS gap_days
FROM daily_states
WHERE credit
WINDOW timeline AS (PARTITION BY document ORDER BY run_date)
QUALIFY to_stage IS NOT NULL
