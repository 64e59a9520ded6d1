-- uses: daily_states
-- What all daily states of an invoice add up to.
SELECT
    document,
    min(run_date) FILTER (stage = 'settled') AS settled_on,
    max(run_date) AS last_seen,
    bool_or(stage = 'error') AS ever_failed,
    count(*) FILTER (stage = 'settled' AND claim IN ('a', 'p')) > 0 AS ever_claimed
FROM daily_states
GROUP BY document
