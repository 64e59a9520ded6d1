-- uses: advance_ledger, worklist_notices
SELECT *
FROM (
    SELECT
        document,
        count(*) AS messages,
        count(DISTINCT (kind, coalesce(email, 'fallback@example.com'))) AS message_keys
    FROM worklist_notices
    WHERE kind IS NOT NULL
    GROUP BY document
)
JOIN (
    SELECT
        document,
        count(*) AS ledger_rows,
        bool_or(closed) AS closed,
        max(receipt_reminders) AS receipt_reminders,
        max(decision_reminders) AS decision_reminders
    FROM advance_ledger
    GROUP BY document
) USING (document)
