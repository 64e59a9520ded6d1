-- uses: report_rows
SELECT * EXCLUDE (run_date) FROM report_rows WHERE run_date = DATE '2024-01-12'
