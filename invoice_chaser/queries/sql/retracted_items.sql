-- uses: addressed_notices, undelivered_messages
-- The queue items of the reminders that bounced.
SELECT item_id, document
FROM addressed_notices JOIN undelivered_messages USING (run_date, document, kind, recipient)
WHERE status = 'bounced' AND kind IN ('receipt_reminder', 'decision_reminder')
