-- uses: daily_states
SELECT * FROM daily_states QUALIFY run_date = min(run_date) OVER (PARTITION BY document)
