-- uses: clean_ledger, clean_snapshots
SELECT
    document,
    supplier_id,
    count(*) OVER (PARTITION BY document) AS suppliers,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen,
    bool_or(stage = 'settled') AS ever_settled,
    EXISTS (SELECT 1 FROM clean_ledger l WHERE l.closed AND l.document = s.document) AS ledger_closed
FROM clean_snapshots s
WHERE document IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY document, supplier_id
QUALIFY suppliers > 1
