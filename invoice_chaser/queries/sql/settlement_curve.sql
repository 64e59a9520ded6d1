-- uses: first_states, invoice_lives, snapshot_days
WITH endings AS (
    SELECT
        s.method,
        (coalesce(l.settled_on, l.last_seen) - s.document_date)::INTEGER AS age_days,
        count(l.settled_on) AS settled,
        count(*) - count(l.settled_on) AS censored
    FROM first_states s JOIN invoice_lives l USING (document)
    WHERE s.credit AND s.document_date BETWEEN (SELECT min(run_date) FROM snapshot_days) AND s.run_date
    GROUP BY ALL
),
exposed AS (
    SELECT
        method,
        age_days,
        (sum(settled + censored) OVER (PARTITION BY method ORDER BY age_days DESC))::BIGINT AS at_risk,
        settled,
        censored
    FROM endings
)
SELECT *, product(1 - settled / at_risk) OVER (PARTITION BY method ORDER BY age_days) AS unsettled_share
FROM exposed
