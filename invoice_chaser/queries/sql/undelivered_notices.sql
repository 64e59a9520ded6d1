-- uses: corrected_ledger, undelivered_messages
SELECT
    m.*,
    coalesce(max(l.receipt_reminders), 0) AS receipt_reminders,
    coalesce(max(l.decision_reminders), 0) AS decision_reminders
FROM undelivered_messages m LEFT JOIN corrected_ledger l ON l.document = m.document
GROUP BY ALL
