-- uses: clean_ledger, queue_items
WITH ledger AS (SELECT * FROM clean_ledger), items AS (SELECT * FROM queue_items)
SELECT * FROM ({merged_ledger})
