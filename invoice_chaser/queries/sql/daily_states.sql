-- uses: clean_snapshots
-- The snapshot row that speaks for an invoice on a day.
SELECT *, count(*) OVER (PARTITION BY document, run_date) AS source_rows
FROM clean_snapshots
WHERE document IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY document, run_date
    ORDER BY inserted_at DESC, supplier_id, ack, receipt, acceptance, claim, payment_form, order_ref,
        document_date, due_date, buyer_city
) = 1
