-- uses: clean_snapshots
SELECT
    invoice_uid,
    source_id,
    min(document) AS document,
    min(run_date) AS first_seen,
    count(*) OVER (PARTITION BY invoice_uid) AS filings,
    row_number() OVER (PARTITION BY invoice_uid ORDER BY min(run_date), source_id) = 1 AS original,
    bool_or(stage = 'settled') AS ever_settled
FROM clean_snapshots
WHERE invoice_uid IS NOT NULL AND source_id IS NOT NULL
GROUP BY invoice_uid, source_id
QUALIFY filings > 1
