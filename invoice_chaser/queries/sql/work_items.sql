-- uses: lookup_by_order, lookup_by_supplier, refresh_warehouses, route_invoices
-- The items of routes 1 to 4 with their contacts.
WITH kept AS (
    SELECT m.document, m.order_ref, m.warehouse, w.email
    FROM lookup_by_supplier m LEFT JOIN refresh_warehouses w USING (warehouse)
    QUALIFY m.warehouse IS NULL
        OR row_number() OVER (PARTITION BY m.document, m.warehouse ORDER BY m.order_ref, w.email) = 1
)
SELECT m.document, w.email, m.order_ref, m.order_no, 1 AS route, m.warehouse
FROM lookup_by_order m LEFT JOIN refresh_warehouses w USING (warehouse)
UNION ALL
SELECT document, email, order_ref, NULL, route, '' FROM route_invoices WHERE route IN (2, 4)
UNION ALL
SELECT
    document, string_agg(email, '' ORDER BY warehouse), order_ref, NULL, 3,
    string_agg(warehouse, ',' ORDER BY warehouse)
FROM kept
GROUP BY document, order_ref
