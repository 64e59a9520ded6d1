-- uses: close_ledger, daily_states
WITH waiting AS (
    SELECT
        document,
        supplier_id,
        stage,
        CASE
            WHEN regexp_full_match(trim(due_date, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND trim(due_date, ' ') >= '0001'
                THEN try_strptime(trim(due_date, ' '), '%Y/%m/%d')::DATE
        END AS due_date
    FROM daily_states
    WHERE run_date = DATE '2024-01-15' AND credit AND (pending OR stage = 'error')
)
SELECT
    *,
    (due_date - DATE '2024-01-15')::INTEGER AS days_left,
    NOT EXISTS (SELECT 1 FROM close_ledger l WHERE l.closed AND l.document = w.document) AS followed_up
FROM waiting w
WHERE due_date <= DATE '2024-01-22'
