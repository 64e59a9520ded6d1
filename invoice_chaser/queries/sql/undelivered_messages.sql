-- uses: addressed_notices, usable_events
-- The queue's messages for which no address ends as delivered.
WITH endings AS (
    SELECT * FROM addressed_notices LEFT JOIN usable_events USING (item_id)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, document, kind, recipient, address ORDER BY logged_at DESC, event_id DESC
    ) = 1
)
SELECT
    run_date, document, kind, recipient,
    CASE WHEN count(outcome) = 0 THEN 'unlogged' WHEN bool_and(outcome = 'bounced') THEN 'bounced' ELSE 'deferred' END
        AS status,
    max(logged_at) AS last_event_at
FROM endings
GROUP BY run_date, document, kind, recipient
HAVING count(*) FILTER (outcome = 'delivered') = 0
