-- uses: first_states, invoice_lives
-- The invoices that predict_slow_settlement trains on or scores, with their outcome.
SELECT document, document_date, NOT coalesce(settled_on - document_date <= 14, false) AS slow
FROM first_states JOIN invoice_lives USING (document)
WHERE credit AND document_date BETWEEN DATE '2023-12-13' AND DATE '2024-01-10'
