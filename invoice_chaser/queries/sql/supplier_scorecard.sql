-- uses: invoice_lives, last_states
SELECT
    s.supplier_id,
    count(*) AS documents,
    count(s.order_no) / count(*) AS usable_share,
    count(*) FILTER (l.ever_failed) AS with_error,
    count(l.settled_on) AS settled,
    count(*) FILTER (l.ever_claimed) AS claimed,
    median((l.settled_on - s.document_date)::DOUBLE) AS median_days
FROM last_states s JOIN invoice_lives l USING (document)
WHERE s.credit AND s.supplier_id IS NOT NULL
GROUP BY s.supplier_id
