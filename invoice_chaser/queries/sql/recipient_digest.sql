-- uses: addressed_notices
WITH pieces AS (
    SELECT item_id, lower(trim(unnest(string_split(recipient, ';')), ' ')) AS piece FROM addressed_notices
),
lines AS (
    SELECT DISTINCT n.run_date, coalesce(p.piece, 'fallback@example.com') AS address, n.kind, n.document
    FROM addressed_notices n
    LEFT JOIN (SELECT * FROM pieces WHERE len(string_split(piece, '@')) = 2) p USING (item_id)
)
SELECT
    run_date,
    address,
    row_number() OVER (PARTITION BY run_date, address ORDER BY kind, document) AS line,
    count(*) OVER (PARTITION BY run_date, address) AS line_count,
    kind,
    document
FROM lines
