-- uses: dated_orders, route_invoices
SELECT r.document, r.order_ref, r.supplier_id, o.warehouse, count(*) AS order_rows
FROM (SELECT DISTINCT document, order_ref, supplier_id FROM route_invoices WHERE route = 3) r
JOIN dated_orders o USING (supplier_id)
WHERE o.order_date BETWEEN DATE '2023-12-15' AND DATE '2024-01-15'
GROUP BY ALL
