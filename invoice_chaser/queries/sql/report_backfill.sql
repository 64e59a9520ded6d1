-- uses: report_rows
SELECT
    run_date,
    route,
    count(*) AS report_rows,
    count(DISTINCT document) AS documents,
    count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS share
FROM report_rows
WHERE run_date <= (SELECT max(updated_at)::DATE FROM notice_ledger)
GROUP BY run_date, route
