-- One clean row per work item, with the kind of its notice.
WITH items AS (
    SELECT
        item_id,
        nullif(trim(document, ' '), '') AS document,
        nullif(trim(email, ' '), '') AS email,
        coalesce(trim(order_ref, ' '), '') AS order_ref,
        route,
        nullif(trim(warehouse, ' '), '') AS warehouse,
        lower(nullif(trim(ack, ' '), '')) AS ack,
        lower(nullif(trim(receipt, ' '), '')) AS receipt,
        lower(nullif(trim(acceptance, ' '), '')) AS acceptance,
        lower(nullif(trim(claim, ' '), '')) AS claim,
        queued_at,
        queued_at::DATE AS run_date,
        count(*) OVER (PARTITION BY item_id) AS deliveries
    FROM notice_queue
)
SELECT DISTINCT
    *,
    CASE
        WHEN document IS NULL THEN NULL
        WHEN route = 4 AND ack = 'e' THEN 'ack_error'
        WHEN route = 4 AND receipt = 'e' THEN 'receipt_error'
        WHEN ack IN ('a', 'p') AND receipt = '.' THEN 'receipt_reminder'
        WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') THEN 'decision_reminder'
        WHEN ack IN ('a', 'p') THEN NULL
        ELSE 'manual'
    END AS kind
FROM items
