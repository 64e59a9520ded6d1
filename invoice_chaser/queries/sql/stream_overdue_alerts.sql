-- uses: clean_snapshots
WITH days AS (
    SELECT DISTINCT document, stage, run_date FROM clean_snapshots WHERE credit AND document IS NOT NULL
),
alerts AS (
    SELECT document, stage, min(run_date) OVER waiting AS waiting_since, run_date AS alert_date
    FROM days
    WINDOW waiting AS (PARTITION BY document, stage ORDER BY run_date)
    QUALIFY row_number() OVER waiting = CASE stage WHEN 'awaiting_receipt' THEN 7 WHEN 'awaiting_decision' THEN 3 END
)
SELECT
    *,
    (
        SELECT min(d.run_date)
        FROM days d
        WHERE d.document = a.document AND d.stage = 'settled' AND d.run_date > a.alert_date
    ) AS settled_on
FROM alerts a
