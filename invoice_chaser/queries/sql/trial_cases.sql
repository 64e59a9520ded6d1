-- The days of the trial on which a reminder was due by lot, each with what the invoice's next check found.
WITH cleaned AS (
    SELECT
        check_id,
        nullif(trim(document, ' '), '') AS document,
        route,
        lower(trim(ack, ' ')) AS ack,
        lower(trim(receipt, ' ')) AS receipt,
        lower(trim(acceptance, ' ')) AS acceptance,
        lower(trim(claim, ' ')) AS claim,
        lower(trim(action, ' ')) AS action,
        checked_at::DATE AS run_date
    FROM reminder_trial
),
counted AS (
    SELECT
        document,
        run_date,
        route,
        action,
        CASE
            WHEN ack IN ('a', 'p') AND receipt = '.' THEN 'awaiting_receipt'
            WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') AND acceptance = '.' AND claim = '.'
                THEN 'awaiting_decision'
            WHEN ack IN ('a', 'p') AND receipt IN ('a', 'p') AND (acceptance IN ('a', 'p') OR claim IN ('a', 'p'))
                THEN 'settled'
            ELSE 'other'
        END AS stage
    FROM cleaned
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document, run_date ORDER BY check_id DESC) = 1
),
followed AS (
    SELECT *, lead(stage) OVER (PARTITION BY document ORDER BY run_date) AS next_stage FROM counted
)
SELECT
    run_date,
    route,
    stage,
    (1 + count(*) FILTER (action = 'sent') OVER earlier)::INTEGER AS reminder_no,
    action = 'sent' AS sent,
    next_stage = 'settled' OR (stage = 'awaiting_receipt' AND next_stage = 'awaiting_decision') AS advanced
FROM followed
WHERE stage IN ('awaiting_receipt', 'awaiting_decision') AND action IN ('sent', 'withheld') AND next_stage IS NOT NULL
WINDOW earlier AS (PARTITION BY document, stage ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
