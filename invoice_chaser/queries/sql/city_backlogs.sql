-- uses: daily_states
-- The backlogs that forecast_backlog learns from and is held against.
SELECT buyer_city, run_date, count(*) AS documents
FROM daily_states
WHERE credit AND pending AND buyer_city IS NOT NULL
GROUP BY buyer_city, run_date
