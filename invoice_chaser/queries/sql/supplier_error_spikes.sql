-- uses: daily_states
WITH days AS (
    SELECT supplier_id, run_date, count(*) AS documents, count(*) FILTER (stage = 'error') AS errors
    FROM daily_states
    GROUP BY supplier_id, run_date
),
rated AS (
    SELECT d.*, (sum(p.errors) + 1) / (sum(p.documents) + 2) AS baseline_rate
    FROM days d JOIN days p ON p.supplier_id = d.supplier_id AND d.run_date - p.run_date BETWEEN 1 AND 14
    GROUP BY d.supplier_id, d.run_date, d.documents, d.errors
    HAVING sum(p.documents) >= 20
)
SELECT *, (errors - documents * baseline_rate) / sqrt(documents * baseline_rate * (1 - baseline_rate)) AS score
FROM rated
WHERE errors >= 3 AND score > 3
