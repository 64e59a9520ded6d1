-- uses: clean_ledger, clean_snapshots, queue_items, series_candidates, shared_days
-- The whole ledger at step 0 and after each of the shared days, worked out one day at a time.
-- A row without `sealed` keeps the recursion going while the ledger is empty.
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT * FROM series_candidates UNION ALL BY NAME SELECT * FROM queue_items WHERE kind IS NOT NULL
),
versions AS (
    SELECT * FROM (SELECT 0::BIGINT AS step, false AS sealed, * FROM clean_ledger UNION ALL BY NAME SELECT 0 AS step)
    UNION ALL (
        WITH today AS (SELECT * FROM shared_days WHERE step = (SELECT max(step) + 1 FROM versions)),
        unclosed AS (SELECT versions.*, run_date FROM versions, today WHERE has_run),
        found AS (
            SELECT * EXCLUDE (step, run_date, settled) FROM ({closed_rows})
            UNION ALL
            SELECT versions.* EXCLUDE (step) FROM versions, today WHERE NOT has_run
        ),
        sent AS (
            SELECT * FROM offered o SEMI JOIN today USING (run_date)
            WHERE item_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM found f WHERE f.closed AND f.document = o.document)
        ),
        ledger AS (SELECT * EXCLUDE (sealed) FROM found WHERE NOT sealed),
        items AS (SELECT * FROM sent WHERE kind LIKE '%reminder')
        SELECT step, recorded.*
        FROM today, (
            SELECT false, * FROM ({merged_ledger})
            UNION ALL
            SELECT * FROM found WHERE sealed IS NOT false
            UNION ALL
            SELECT true, document, order_ref, email, ack, receipt, acceptance, claim, route, queued_at, true, 0, 0
            FROM sent
            WHERE kind NOT LIKE '%reminder'
        ) recorded
    )
)
SELECT * EXCLUDE (sealed) FROM versions WHERE sealed IS NOT NULL
