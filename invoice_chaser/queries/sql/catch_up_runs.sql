-- uses: clean_ledger, series_notices, series_timeline, snapshot_days
-- Closing is never undone, so it is enough to close once, before the last run.
WITH last_run AS (SELECT max(run_date) AS run_date FROM snapshot_days WHERE run_date >= DATE '2024-01-15'),
before_last_run AS (
    WITH ledger AS (SELECT * FROM clean_ledger),
    items AS (SELECT * FROM series_notices ANTI JOIN last_run USING (run_date))
    SELECT * FROM ({merged_ledger})
),
ledger AS (
    SELECT * REPLACE (
        closed OR ((SELECT run_date FROM last_run) IS NOT NULL AND (
            receipt_reminders >= 7
            OR decision_reminders >= 3
            OR EXISTS (SELECT 1 FROM series_timeline t WHERE t.settled AND t.document = l.document)
        )) AS closed
    )
    FROM before_last_run l
),
items AS (SELECT * FROM series_notices SEMI JOIN last_run USING (run_date))
SELECT * FROM ({merged_ledger})
