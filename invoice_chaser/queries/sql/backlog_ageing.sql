-- uses: daily_states
SELECT
    run_date,
    CASE grouping(buyer_city, stage) WHEN 0 THEN 'stage' WHEN 1 THEN 'city' ELSE 'day' END AS level,
    buyer_city,
    stage,
    count(*) AS documents,
    count(*) FILTER (run_date - document_date <= 3) AS up_to_3,
    count(*) FILTER (run_date - document_date BETWEEN 4 AND 7) AS from_4_to_7,
    count(*) FILTER (run_date - document_date BETWEEN 8 AND 14) AS from_8_to_14,
    count(*) FILTER (run_date - document_date > 14) AS over_14,
    count(*) FILTER (document_date IS NULL) AS undated
FROM daily_states
WHERE credit AND (pending OR stage = 'error')
GROUP BY run_date, ROLLUP (buyer_city, stage)
