-- uses: daily_states
WITH counts AS (
    SELECT
        run_date,
        supplier_id,
        count(*) AS documents,
        count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS share,
        min(document_date) AS oldest_date
    FROM daily_states
    WHERE credit AND pending
    GROUP BY run_date, supplier_id
)
SELECT
    run_date,
    row_number() OVER (PARTITION BY run_date ORDER BY documents DESC, supplier_id)::INTEGER AS place,
    supplier_id, documents, share, oldest_date
FROM counts
WHERE supplier_id IS NOT NULL
QUALIFY place <= 10
