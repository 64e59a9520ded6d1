-- uses: open_invoices, work_items
WITH resolved AS (
    SELECT i.document, i.email, i.order_ref, i.route, i.warehouse, s.ack, s.receipt, s.acceptance, s.claim
    FROM work_items i JOIN open_invoices s USING (document, order_ref)
)
SELECT * FROM resolved
UNION ALL
SELECT document, 'fallback@example.com', order_ref, 5, '', ack, receipt, acceptance, claim
FROM open_invoices
WHERE pending AND document NOT IN (SELECT document FROM resolved)
