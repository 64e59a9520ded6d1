-- uses: dated_orders, refresh_warehouses
WITH pieces AS (
    SELECT warehouse, lower(trim(unnest(string_split(email, ';')), ' ')) AS address FROM refresh_warehouses
)
SELECT
    o.supplier_id,
    string_agg(DISTINCT o.warehouse, ',' ORDER BY o.warehouse) AS warehouses,
    string_agg(DISTINCT a.address, ';' ORDER BY a.address) AS emails,
    count(DISTINCT o.warehouse) FILTER (a.address IS NULL) AS unreachable
FROM dated_orders o
LEFT JOIN (SELECT * FROM pieces WHERE address <> '') a ON a.warehouse = o.warehouse
WHERE o.supplier_id IS NOT NULL AND o.warehouse IS NOT NULL
    AND o.order_date BETWEEN DATE '2023-12-15' AND DATE '2024-01-15'
GROUP BY o.supplier_id
