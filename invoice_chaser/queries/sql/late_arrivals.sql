-- uses: first_states, snapshot_days
SELECT
    s.document,
    s.supplier_id,
    s.document_date,
    s.run_date AS first_seen,
    (s.run_date - s.document_date)::INTEGER AS delay_days,
    count(*) AS missed_runs
FROM first_states s JOIN snapshot_days d ON d.run_date > s.document_date AND d.run_date < s.run_date
GROUP BY ALL
