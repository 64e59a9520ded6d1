-- uses: daily_states
SELECT
    document, run_date, supplier_id, ack, receipt, acceptance, claim, payment_form, order_ref,
    document_date, due_date, buyer_city, stage, source_rows
FROM daily_states
