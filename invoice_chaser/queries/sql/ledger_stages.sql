-- uses: clean_ledger
-- Clean ledger rows with the stage of their own statuses.
SELECT
    *,
    CASE
        WHEN ack = 'e' OR receipt = 'e' THEN 'error'
        WHEN ack IN ('a', 'p') AND receipt = '.' THEN 'awaiting_receipt'
        WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') AND acceptance = '.' AND claim = '.'
            THEN 'awaiting_decision'
        WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') AND (acceptance IN ('a', 'p') OR claim IN ('a', 'p'))
            THEN 'settled'
        ELSE 'other'
    END AS stage
FROM clean_ledger
