-- uses: trial_cases
-- The exact columns of learn_reminder_caps: what each reminder gained among the cases that it does not learn from.
SELECT
    route,
    stage,
    reminder_no,
    count(*) FILTER (held_out) AS test_cases,
    avg(advanced::INTEGER) FILTER (held_out AND sent) - avg(advanced::INTEGER) FILTER (held_out AND NOT sent)
        AS observed_lift
FROM (SELECT *, run_date >= DATE '2023-10-02' AS held_out FROM trial_cases)
GROUP BY route, stage, reminder_no
