-- uses: clean_snapshots
SELECT run_date, buyer_city, stage, count(DISTINCT document) AS documents, max(inserted_at) AS last_inserted_at
FROM clean_snapshots
WHERE credit AND document IS NOT NULL
GROUP BY run_date, buyer_city, stage
