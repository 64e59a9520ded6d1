-- uses: clean_snapshots
-- The exact counts that frequent_unusable_references estimates.
SELECT lower(order_ref) AS reference, count(*) AS snapshot_rows FROM clean_snapshots WHERE method = 'none' GROUP BY ALL
