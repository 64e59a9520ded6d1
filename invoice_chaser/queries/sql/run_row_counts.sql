-- uses: build_worklist, lookup_by_order, lookup_by_supplier, lookup_misses, route_invoices
SELECT step, route, count(*) AS row_count, count(DISTINCT document) AS documents
FROM (
    SELECT 'routed' AS step, route, document FROM route_invoices
    UNION ALL SELECT 'order_matches', 1, document FROM lookup_by_order
    UNION ALL SELECT 'supplier_matches', 3, document FROM lookup_by_supplier
    UNION ALL SELECT 'misses', route, document FROM lookup_misses
    UNION ALL SELECT 'worklist', route, document FROM build_worklist
)
GROUP BY step, route
