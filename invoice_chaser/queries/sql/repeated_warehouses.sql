-- uses: lookup_by_supplier
SELECT document, warehouse, sum(m.order_rows)::BIGINT AS order_rows
FROM (SELECT DISTINCT document, supplier_id, warehouse, order_rows FROM lookup_by_supplier) m
WHERE warehouse IS NOT NULL
GROUP BY document, warehouse
HAVING sum(m.order_rows) > 1
