-- uses: clean_snapshots, snapshot_days
-- The exact counts that approx_distinct_invoices estimates.
SELECT
    d.run_date,
    count(s.run_date) AS snapshot_rows,
    count(DISTINCT s.document) AS documents,
    count(DISTINCT s.supplier_id) AS suppliers
FROM snapshot_days d
LEFT JOIN clean_snapshots s ON s.credit AND s.pending AND d.run_date - s.run_date BETWEEN 0 AND 6
GROUP BY d.run_date
