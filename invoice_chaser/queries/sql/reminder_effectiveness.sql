-- uses: daily_states, ledger_stages
WITH sent AS (
    SELECT DISTINCT document, updated_at::DATE AS sent_on, route, stage
    FROM ledger_stages
    WHERE document IS NOT NULL AND stage IN ('awaiting_receipt', 'awaiting_decision')
),
outcomes AS (
    SELECT r.route, r.stage, arg_min(s.stage, s.run_date) AS next_stage
    FROM sent r LEFT JOIN daily_states s ON s.document = r.document AND s.run_date - r.sent_on BETWEEN 1 AND 7
    GROUP BY r.document, r.sent_on, r.route, r.stage
)
SELECT
    route,
    stage,
    count(*) AS reminders,
    count(next_stage) AS followed,
    count(*) FILTER (
        next_stage = 'settled' OR (next_stage = 'awaiting_decision' AND stage = 'awaiting_receipt')
    ) AS advanced,
    advanced / nullif(followed, 0) AS advance_rate
FROM outcomes
GROUP BY route, stage
