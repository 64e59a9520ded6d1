-- uses: dated_orders, refresh_warehouses
WITH recent AS (
    SELECT * FROM dated_orders WHERE order_date BETWEEN DATE '2023-10-15' AND DATE '2024-01-15'
),
problems AS (
    SELECT warehouse, 'unlisted' AS problem FROM recent ANTI JOIN refresh_warehouses USING (warehouse)
    UNION SELECT warehouse, 'listed_twice' FROM refresh_warehouses GROUP BY warehouse HAVING count(*) > 1
    UNION SELECT warehouse, 'no_email' FROM refresh_warehouses GROUP BY warehouse HAVING count(email) = 0
    UNION SELECT warehouse, 'no_separator' FROM refresh_warehouses WHERE NOT ends_with(email, ';')
    UNION SELECT warehouse, 'inactive' FROM refresh_warehouses WHERE lower(state) = 'inactiva'
)
SELECT p.warehouse, p.problem, count(o.order_date) AS order_rows, count(DISTINCT o.supplier_id) AS suppliers
FROM problems p LEFT JOIN recent o ON o.warehouse = p.warehouse
WHERE p.warehouse IS NOT NULL
GROUP BY p.warehouse, p.problem
