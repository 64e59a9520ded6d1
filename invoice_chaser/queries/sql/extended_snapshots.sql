-- uses: ingest_invoice_export
-- The snapshot history with the export's rows beside those of its day.
SELECT * FROM invoice_snapshots UNION ALL BY NAME SELECT * FROM ingest_invoice_export
