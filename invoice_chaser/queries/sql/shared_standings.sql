-- uses: clean_snapshots, series_candidates, shared_days, shared_ledger_runs, shared_versions, snapshot_days
-- Each invoice after the shared days and a last closing, with the run days whose worklist held it.
WITH found_by_runs AS (
    WITH unclosed AS (SELECT v.*, d.run_date FROM shared_versions v JOIN shared_days d ON d.step = v.step + 1)
    SELECT * FROM ({closed_rows})
),
worklists AS (
    SELECT document, list(DISTINCT run_date) AS run_days
    FROM series_candidates ANTI JOIN (SELECT * FROM found_by_runs WHERE closed) USING (run_date, document)
    GROUP BY document
),
unclosed AS (SELECT *, (SELECT max(run_date) FROM snapshot_days) AS run_date FROM shared_ledger_runs)
SELECT
    document,
    max(receipt_reminders) AS receipts,
    max(decision_reminders) AS decisions,
    bool_or(closed) AS closed,
    any_value(run_days) AS run_days
FROM ({closed_rows}) LEFT JOIN worklists USING (document)
WHERE document IS NOT NULL
GROUP BY document
