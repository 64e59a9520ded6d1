-- Ledger rows after cleaning.
SELECT
    nullif(trim(document, ' '), '') AS document,
    coalesce(trim(order_ref, ' '), '') AS order_ref,
    nullif(trim(email, ' '), '') AS email,
    lower(nullif(trim(ack, ' '), '')) AS ack,
    lower(nullif(trim(receipt, ' '), '')) AS receipt,
    lower(nullif(trim(acceptance, ' '), '')) AS acceptance,
    lower(nullif(trim(claim, ' '), '')) AS claim,
    route, updated_at, closed, receipt_reminders, decision_reminders
FROM notice_ledger
