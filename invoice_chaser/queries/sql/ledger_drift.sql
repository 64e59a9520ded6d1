-- uses: daily_states, ledger_stages
WITH entries AS (
    SELECT *
    FROM ledger_stages
    WHERE document IS NOT NULL
    QUALIFY NOT bool_or(closed) OVER (PARTITION BY document) AND row_number() OVER (
        PARTITION BY document ORDER BY updated_at DESC, order_ref, ack, receipt, acceptance, claim
    ) = 1
)
SELECT
    e.document,
    CASE
        WHEN s.document IS NULL THEN 'absent'
        WHEN s.stage = 'settled' THEN 'settled'
        WHEN s.order_ref <> e.order_ref THEN 'reference_changed'
        WHEN s.stage <> e.stage THEN 'stage_changed'
    END AS finding,
    e.stage AS ledger_stage,
    s.stage AS current_stage,
    (DATE '2024-01-15' - e.updated_at::DATE)::INTEGER AS idle_days
FROM entries e LEFT JOIN daily_states s ON s.document = e.document AND s.run_date = DATE '2024-01-15'
WHERE finding IS NOT NULL
