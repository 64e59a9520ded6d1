-- uses: clean_ledger, last_states, snapshot_days
SELECT
    s.document,
    s.supplier_id,
    s.document_date,
    s.run_date AS last_seen,
    s.stage,
    CASE
        WHEN s.document_date IS NULL THEN 'undated'
        WHEN d.next_day - s.document_date > 30 THEN 'aged_out'
        ELSE 'withdrawn'
    END AS reason,
    (SELECT max(updated_at) FROM clean_ledger l WHERE l.document = s.document) AS last_notice_at
FROM last_states s JOIN snapshot_days d USING (run_date)
WHERE s.credit AND (s.pending OR s.stage = 'error') AND d.next_day IS NOT NULL
