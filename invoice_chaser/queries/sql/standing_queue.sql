-- uses: retracted_items
-- The raw queue without the items of reminders that bounced.
SELECT * FROM notice_queue ANTI JOIN retracted_items USING (item_id)
