-- uses: credit_moves
WITH RECURSIVE chain AS (
    SELECT supplier_id, from_stage, to_stage, count(*) AS moves
    FROM credit_moves
    WHERE from_stage <> 'settled' AND supplier_id IS NOT NULL
    GROUP BY ALL
),
chances AS (
    SELECT DISTINCT 0 AS step, supplier_id, from_stage AS stage, 0::DOUBLE AS chance FROM chain
    UNION ALL
    SELECT
        own.step + 1,
        own.supplier_id,
        own.stage,
        sum(c.moves * CASE WHEN c.to_stage = 'settled' THEN 1 ELSE coalesce(reached.chance, 0) END) / sum(c.moves)
    FROM chances own
    JOIN chain c ON c.supplier_id = own.supplier_id AND c.from_stage = own.stage
    LEFT JOIN chances reached ON reached.supplier_id = c.supplier_id AND reached.stage = c.to_stage
    WHERE own.step < 10
    GROUP BY own.step, own.supplier_id, own.stage
)
SELECT v.supplier_id, v.stage, sum(c.moves)::BIGINT AS moves, v.chance AS settle_chance
FROM chances v JOIN chain c ON c.supplier_id = v.supplier_id AND c.from_stage = v.stage
WHERE v.step = 10
GROUP BY v.supplier_id, v.stage, v.chance
