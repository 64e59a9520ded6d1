-- uses: clean_snapshots, dated_orders
SELECT DISTINCT s.document, s.document_date, s.order_no, o.warehouse, o.order_date
FROM clean_snapshots s JOIN dated_orders o USING (order_no)
WHERE s.credit AND s.document IS NOT NULL AND o.warehouse IS NOT NULL
    AND o.order_date BETWEEN s.document_date - 90 AND s.document_date + 30
