-- uses: worklist_notices
SELECT
    route,
    row_number() OVER (
        PARTITION BY route ORDER BY document, order_ref, warehouse, email, ack, receipt, acceptance, claim
    )::INTEGER AS place,
    document, order_ref, warehouse, email,
    coalesce(kind, 'skipped') AS kind,
    'trial@example.com' AS recipient
FROM worklist_notices
QUALIFY place <= 2
