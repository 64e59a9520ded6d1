-- Snapshot rows after cleaning, with their day, stage and order number.
WITH cleaned AS (
    SELECT
        nullif(trim(document, ' '), '') AS document,
        document_date,
        nullif(trim(due_date, ' '), '') AS due_date,
        lower(nullif(trim(payment_form, ' '), '')) AS payment_form,
        nullif(trim(document_time, ' '), '') AS document_time,
        nullif(trim(supplier_id, ' '), '') AS supplier_id,
        nullif(trim(supplier_name, ' '), '') AS supplier_name,
        coalesce(trim(order_ref, ' '), '') AS order_ref,
        nullif(trim(buyer_city, ' '), '') AS buyer_city,
        lower(nullif(trim(invoice_uid, ' '), '')) AS invoice_uid,
        lower(nullif(trim(ack, ' '), '')) AS ack,
        lower(nullif(trim(receipt, ' '), '')) AS receipt,
        lower(nullif(trim(acceptance, ' '), '')) AS acceptance,
        lower(nullif(trim(claim, ' '), '')) AS claim,
        nullif(trim(source_id, ' '), '') AS source_id,
        inserted_at,
        inserted_at::DATE AS run_date
    FROM invoice_snapshots
),
classified AS (
    SELECT
        *,
        coalesce(payment_form = 'credito', false) AS credit,
        CASE
            WHEN ack = 'e' OR receipt = 'e' THEN 'error'
            WHEN ack IN ('a', 'p') AND receipt = '.' THEN 'awaiting_receipt'
            WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') AND acceptance = '.' AND claim = '.'
                THEN 'awaiting_decision'
            WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') AND (acceptance IN ('a', 'p') OR claim IN ('a', 'p'))
                THEN 'settled'
            ELSE 'other'
        END AS stage,
        CASE
            WHEN length(order_ref) = 6 AND regexp_full_match(
                order_ref, '[+-]?[$]?([0-9][0-9,]*[.]?[0-9]*|[.][0-9]+)([eEdD][+-]?[0-9]{1,2})?'
            ) THEN 'direct'
            WHEN regexp_matches(order_ref, '[0-9]{6}') AND NOT regexp_matches(order_ref, '[0-9]{7}') THEN 'rescued'
            ELSE 'none'
        END AS method
    FROM cleaned
)
SELECT
    *,
    stage IN ('awaiting_receipt', 'awaiting_decision') AS pending,
    CASE method WHEN 'direct' THEN order_ref WHEN 'rescued' THEN regexp_extract(order_ref, '[0-9]{6}') END AS order_no
FROM classified
