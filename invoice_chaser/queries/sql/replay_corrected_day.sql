-- uses: corrected_snapshots, series_notices
WITH replayed AS (
    WITH invoice_snapshots AS (SELECT * FROM corrected_snapshots)
    SELECT * FROM ({series_notices})
)
SELECT
    run_date, document, kind,
    count(*) FILTER (NOT corrected) AS notices_before,
    count(*) FILTER (corrected) AS notices_after
FROM (SELECT *, false AS corrected FROM series_notices UNION ALL SELECT *, true FROM replayed)
GROUP BY run_date, document, kind
HAVING notices_before <> notices_after
