-- uses: clean_snapshots, dated_orders
WITH runs AS (
    SELECT
        run_date,
        run_date - 30 AS invoice_from,
        (run_date - INTERVAL 3 MONTH)::DATE AS order_from,
        (run_date - INTERVAL 1 MONTH)::DATE AS supplier_from,
        count(*) FILTER (document_date BETWEEN run_date - 30 AND run_date) AS invoice_rows,
        count(*) - invoice_rows AS outside_rows
    FROM clean_snapshots
    GROUP BY run_date
)
SELECT
    *,
    (SELECT count(*) FROM dated_orders WHERE order_date BETWEEN order_from AND run_date) AS order_rows,
    (SELECT count(*) FROM dated_orders WHERE order_date BETWEEN supplier_from AND run_date) AS supplier_rows
FROM runs
