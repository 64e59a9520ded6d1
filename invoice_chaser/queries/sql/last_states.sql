-- uses: daily_states
SELECT * FROM daily_states QUALIFY run_date = max(run_date) OVER (PARTITION BY document)
