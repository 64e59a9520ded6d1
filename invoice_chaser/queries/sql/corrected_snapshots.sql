-- uses: ingest_invoice_export
-- The snapshot history after the export has replaced its day.
SELECT * FROM invoice_snapshots WHERE inserted_at::DATE <> DATE '2024-01-15'
UNION ALL BY NAME
SELECT * FROM ingest_invoice_export
