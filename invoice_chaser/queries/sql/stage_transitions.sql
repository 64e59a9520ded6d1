-- uses: credit_moves
SELECT
    from_stage,
    to_stage,
    count(*) AS moves,
    count(DISTINCT document) AS documents,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share,
    avg(gap_days) AS mean_gap_days
FROM credit_moves
GROUP BY from_stage, to_stage
