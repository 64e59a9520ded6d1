-- uses: clean_ledger, clean_snapshots
SELECT * REPLACE (
    closed OR decision_reminders >= 3 OR receipt_reminders >= 7 OR EXISTS (
        SELECT 1
        FROM clean_snapshots s
        WHERE s.document = l.document AND s.run_date = DATE '2024-01-15' AND s.stage = 'settled'
    ) AS closed
)
FROM clean_ledger l
