-- The table `unclosed`, which the including statement defines, after the closing of a run on its `run_date`.
SELECT * REPLACE (
    closed OR decision_reminders >= 3 OR receipt_reminders >= 7 OR settled IS NOT NULL AS closed
)
FROM unclosed
LEFT JOIN (SELECT DISTINCT run_date, document, true AS settled FROM clean_snapshots WHERE stage = 'settled')
    USING (run_date, document)
