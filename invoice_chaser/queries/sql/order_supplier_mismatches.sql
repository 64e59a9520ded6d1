-- uses: clean_orders, clean_snapshots
SELECT
    i.document, i.supplier_id, i.order_no,
    min(o.supplier_id) AS order_supplier_id,
    count(DISTINCT o.supplier_id) AS order_suppliers
FROM clean_snapshots i JOIN clean_orders o ON o.order_no = i.order_no
WHERE i.credit AND i.document IS NOT NULL AND i.supplier_id IS NOT NULL AND o.supplier_id IS NOT NULL
GROUP BY i.document, i.supplier_id, i.order_no
HAVING NOT bool_or(
    split_part(replace(o.supplier_id, '.', ''), '-', 1) = split_part(replace(i.supplier_id, '.', ''), '-', 1)
)
