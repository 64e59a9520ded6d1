-- uses: clean_snapshots, dated_orders, refresh_exception_suppliers, refresh_warehouses
-- The notices of every run from 2024-01-15 on, if no invoice were ever closed.
WITH taken AS (
    SELECT * FROM clean_snapshots WHERE run_date >= DATE '2024-01-15' AND credit AND document IS NOT NULL
),
unnumbered AS (
    SELECT *
    FROM taken
    WHERE pending
    QUALIFY method = 'none' AND NOT bool_or(method = 'rescued') OVER (PARTITION BY run_date, document)
),
listed AS (
    SELECT u.run_date, u.document, u.order_ref, e.email
    FROM unnumbered u JOIN refresh_exception_suppliers e USING (supplier_id)
),
kept AS (
    SELECT u.run_date, u.document, u.order_ref, o.warehouse, w.email
    FROM (SELECT * FROM unnumbered ANTI JOIN listed USING (run_date, document)) u
    JOIN dated_orders o
        ON o.supplier_id = u.supplier_id AND o.order_date BETWEEN u.run_date - INTERVAL 1 MONTH AND u.run_date
    LEFT JOIN refresh_warehouses w ON w.warehouse = o.warehouse
    QUALIFY o.warehouse IS NULL
        OR row_number() OVER (PARTITION BY u.run_date, u.document, o.warehouse ORDER BY u.order_ref, w.email) = 1
),
routed AS (
    SELECT t.run_date, t.document, t.order_ref, w.email, 1 AS route
    FROM taken t
    JOIN dated_orders o ON o.order_no = t.order_no AND o.order_date BETWEEN t.run_date - INTERVAL 3 MONTH AND t.run_date
    LEFT JOIN refresh_warehouses w ON w.warehouse = o.warehouse
    WHERE t.pending
    UNION ALL SELECT *, 2 FROM listed
    UNION ALL SELECT run_date, document, order_ref, string_agg(email, '' ORDER BY warehouse), 3 FROM kept GROUP BY ALL
    UNION ALL SELECT run_date, document, order_ref, 'fallback@example.com', 4 FROM taken WHERE ack = 'e'
    UNION ALL SELECT run_date, document, order_ref, 'fallback@example.com', 4 FROM taken WHERE receipt = 'e'
),
worklists AS (
    SELECT r.*, t.ack, t.receipt, t.acceptance, t.claim FROM routed r JOIN taken t USING (run_date, document, order_ref)
    UNION ALL
    SELECT run_date, document, order_ref, 'fallback@example.com', 5, ack, receipt, acceptance, claim
    FROM taken ANTI JOIN routed USING (run_date, document)
    WHERE pending
)
SELECT
    *,
    run_date + INTERVAL 8 HOUR AS queued_at,
    CASE
        WHEN document IS NULL THEN NULL
        WHEN route = 4 AND ack = 'e' THEN 'ack_error'
        WHEN route = 4 AND receipt = 'e' THEN 'receipt_error'
        WHEN ack IN ('a', 'p') AND receipt = '.' THEN 'receipt_reminder'
        WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') THEN 'decision_reminder'
        WHEN ack IN ('a', 'p') THEN NULL
        ELSE 'manual'
    END AS kind
FROM worklists
WHERE kind IS NOT NULL
