-- uses: daily_states
-- The shares by which supplier_segments groups suppliers.
SELECT
    supplier_id,
    count(order_no) / count(*) AS usable_share,
    count(*) FILTER (stage = 'error') / count(*) AS error_share,
    count(*) FILTER (pending) / count(*) AS pending_share
FROM daily_states
WHERE credit AND supplier_id IS NOT NULL
GROUP BY supplier_id
HAVING count(DISTINCT document) >= 5
