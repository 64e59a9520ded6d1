-- uses: clean_orders, last_states
-- The invoices that predict_warehouse trains on or scores, with their known warehouse.
SELECT
    document,
    supplier_id,
    document_date < DATE '2024-01-08' AS trains,
    (
        SELECT min(warehouse) FROM clean_orders o WHERE o.order_no = s.order_no HAVING count(DISTINCT warehouse) = 1
    ) AS known_warehouse
FROM last_states s
WHERE credit AND document_date IS NOT NULL
