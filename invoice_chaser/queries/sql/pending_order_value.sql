-- uses: clean_orders, clean_snapshots
WITH cited AS (
    SELECT DISTINCT *, regexp_replace(vr_pendiente, '[$, ]', '', 'g') AS plain
    FROM clean_orders
    WHERE order_date BETWEEN DATE '2023-10-15' AND DATE '2024-01-15' AND order_no IN (
        SELECT order_no
        FROM clean_snapshots
        WHERE run_date = DATE '2024-01-15' AND credit AND stage = 'awaiting_receipt' AND document IS NOT NULL
    )
),
priced AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(plain, '-?[0-9]{1,15}([.][0-9]{1,2})?') THEN plain::DECIMAL(28, 2) END AS amount
    FROM cited
)
SELECT
    warehouse,
    count(*) AS order_rows,
    count(DISTINCT order_no) AS order_numbers,
    count(*) - count(amount) AS unreadable,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS outstanding
FROM priced
GROUP BY warehouse
