-- uses: dated_orders, route_invoices
SELECT r.document, r.order_ref, r.order_no, o.warehouse, o.order_date
FROM route_invoices r JOIN dated_orders o USING (order_no)
WHERE r.route = 1 AND o.order_date BETWEEN DATE '2023-10-15' AND DATE '2024-01-15'
