-- uses: daily_states
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY document ORDER BY run_date)
            - row_number() OVER (PARTITION BY document, ack, receipt, acceptance, claim ORDER BY run_date) AS island
    FROM daily_states
)
SELECT
    document,
    min(run_date) AS valid_from,
    lead(min(run_date)) OVER (PARTITION BY document ORDER BY min(run_date)) AS valid_to,
    max(run_date) AS last_seen,
    count(*) AS days_seen,
    ack, receipt, acceptance, claim, stage
FROM islands
GROUP BY document, island, ack, receipt, acceptance, claim, stage
