-- uses: clean_snapshots, dated_orders
WITH typed AS (
    SELECT DISTINCT document, supplier_id, order_ref, order_no, regexp_replace(order_ref, '[^0-9]', '', 'g') AS digits
    FROM clean_snapshots
    WHERE run_date = DATE '2024-01-15' AND credit AND pending AND document IS NOT NULL
),
numbers AS (
    SELECT DISTINCT supplier_id, order_no
    FROM dated_orders
    WHERE order_date BETWEEN DATE '2023-10-15' AND DATE '2024-01-15' AND regexp_full_match(order_no, '[0-9]{6}')
),
nearest AS (
    SELECT t.document, t.supplier_id, t.order_ref, n.order_no, levenshtein(t.digits, n.order_no)::INTEGER AS distance
    FROM typed t JOIN numbers n USING (supplier_id)
    WHERE length(t.digits) BETWEEN 5 AND 7
    WINDOW rivals AS (PARTITION BY t.document, t.supplier_id, t.order_ref)
    QUALIFY distance = min(distance) OVER rivals
        AND NOT bool_or(t.order_no IS NOT DISTINCT FROM n.order_no) OVER rivals
)
SELECT document, supplier_id, order_ref, min(order_no) AS suggested_order_no, distance, count(*) AS candidates
FROM nearest
WHERE distance <= 1
GROUP BY document, supplier_id, order_ref, distance
