-- uses: series_notices
SELECT run_date, route, kind, count(*) AS notices, count(DISTINCT document) AS documents
FROM series_notices
GROUP BY run_date, route, kind
