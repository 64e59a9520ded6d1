-- uses: clean_orders
SELECT order_date, order_no, supplier_id, warehouse FROM clean_orders WHERE order_date IS NOT NULL
