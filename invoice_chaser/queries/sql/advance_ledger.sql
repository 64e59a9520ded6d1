-- uses: close_ledger, worklist_notices
WITH ledger AS (SELECT * FROM close_ledger), items AS (SELECT * FROM worklist_notices)
SELECT * FROM ({merged_ledger})
