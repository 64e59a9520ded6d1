-- uses: clean_snapshots
SELECT DISTINCT document, order_ref, method, order_no FROM clean_snapshots WHERE document IS NOT NULL
