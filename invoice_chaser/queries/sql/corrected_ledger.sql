-- uses: clean_ledger, queue_items, retracted_items
-- The ledger after the queue's notices, without the reminders that bounced.
WITH ledger AS (SELECT * FROM clean_ledger),
items AS (SELECT * FROM queue_items ANTI JOIN retracted_items USING (item_id))
SELECT * FROM ({merged_ledger})
