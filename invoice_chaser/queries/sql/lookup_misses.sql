-- uses: lookup_by_order, lookup_by_supplier, route_invoices
-- The lookup alerts without their wording.
SELECT document, order_ref, order_no, supplier_id, route, 'ops@example.com' AS recipient
FROM route_invoices r
WHERE (route = 1 AND NOT EXISTS (SELECT 1 FROM lookup_by_order m WHERE m.order_no = r.order_no))
    OR (route = 3 AND NOT EXISTS (SELECT 1 FROM lookup_by_supplier m WHERE m.supplier_id = r.supplier_id))
