-- uses: shared_days, shared_versions
WITH sides AS (
    SELECT *, true AS later FROM shared_versions
    UNION ALL
    SELECT * REPLACE (step + 1 AS step), false FROM shared_versions
),
tallied AS (
    SELECT * EXCLUDE (later), count(*) FILTER (NOT later) AS earlier_copies, count(*) FILTER (later) AS copies
    FROM sides
    GROUP BY ALL
)
SELECT
    run_date,
    document,
    sum(earlier_copies)::BIGINT AS rows_before,
    sum(copies)::BIGINT AS rows_after,
    sum(closed::INTEGER * (copies - earlier_copies))::BIGINT AS newly_closed,
    max(receipt_reminders) FILTER (copies > 0) AS receipt_reminders,
    max(decision_reminders) FILTER (copies > 0) AS decision_reminders,
    max(updated_at) FILTER (copies > 0) AS updated_at
FROM tallied JOIN shared_days USING (step)
GROUP BY run_date, document
HAVING bool_or(copies <> earlier_copies)
