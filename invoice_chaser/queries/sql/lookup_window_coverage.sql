-- uses: dated_orders, route_invoices
WITH requests AS (
    SELECT DISTINCT
        route, document, order_ref, supplier_id,
        CASE route WHEN 1 THEN order_no ELSE supplier_id END AS sought,
        unnest([1, 2, 3, 6, 12]) AS months
    FROM route_invoices
    WHERE route IN (1, 3)
),
offers AS (
    SELECT 1 AS route, order_no AS sought, warehouse, order_date FROM dated_orders
    UNION ALL
    SELECT 3, supplier_id, warehouse, order_date FROM dated_orders
),
answers AS (
    SELECT r.route, r.months, count(o.order_date) > 0 AS found, count(DISTINCT o.warehouse) AS warehouses
    FROM requests r
    LEFT JOIN offers o ON o.route = r.route AND o.sought = r.sought
        AND o.order_date BETWEEN DATE '2024-01-15' - to_months(r.months) AND DATE '2024-01-15'
    GROUP BY r.route, r.months, r.document, r.order_ref, r.supplier_id
)
SELECT
    route, months, count(*) AS requests, count(*) FILTER (found) AS matched,
    avg(warehouses) FILTER (found) AS mean_warehouses
FROM answers
GROUP BY route, months
