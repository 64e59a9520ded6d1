-- uses: daily_states
WITH codes AS (
    SELECT
        document,
        run_date,
        unnest(['ack', 'receipt', 'acceptance', 'claim']) AS status_name,
        unnest([ack, receipt, acceptance, claim]) AS code
    FROM daily_states
),
fallen AS (
    SELECT document, status_name, run_date, code AS new_code, lag(run_date) OVER timeline AS last_done_on
    FROM codes
    WHERE code IN ('a', 'p', 'e', '.')
    WINDOW timeline AS (PARTITION BY document, status_name ORDER BY run_date)
    QUALIFY code IN ('.', 'e') AND lag(code) OVER timeline IN ('a', 'p')
)
SELECT
    *,
    (
        SELECT min(c.run_date)
        FROM codes c
        WHERE c.document = f.document AND c.status_name = f.status_name AND c.run_date > f.run_date
            AND c.code IN ('a', 'p')
    ) AS restored_on
FROM fallen f
