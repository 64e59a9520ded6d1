-- uses: first_states, last_states
SELECT
    l.document, f.run_date AS first_seen, l.run_date AS last_seen, l.supplier_id, l.payment_form, l.order_ref,
    l.ack, l.receipt, l.acceptance, l.claim, l.stage
FROM last_states l JOIN first_states f USING (document)
