-- uses: open_invoices, refresh_exception_suppliers
WITH unnumbered AS (
    SELECT *
    FROM open_invoices
    WHERE pending AND method = 'none'
        AND document NOT IN (SELECT document FROM open_invoices WHERE pending AND method = 'rescued')
),
listed AS (
    SELECT u.document, u.order_ref, u.supplier_id, e.email
    FROM unnumbered u JOIN refresh_exception_suppliers e USING (supplier_id)
)
SELECT document, order_ref, order_no, supplier_id, 1 AS route, NULL::VARCHAR AS email, NULL::VARCHAR AS error_stage
FROM open_invoices WHERE pending AND method <> 'none'
UNION ALL
SELECT document, order_ref, NULL, supplier_id, 2, email, NULL FROM listed
UNION ALL
SELECT document, order_ref, NULL, supplier_id, 3, NULL, NULL
FROM unnumbered WHERE document NOT IN (SELECT document FROM listed)
UNION ALL
SELECT document, order_ref, NULL, supplier_id, 4, 'fallback@example.com', 'ack' FROM open_invoices WHERE ack = 'e'
UNION ALL
SELECT document, order_ref, NULL, supplier_id, 4, 'fallback@example.com', 'receipt'
FROM open_invoices WHERE receipt = 'e'
