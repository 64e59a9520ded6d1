-- uses: usable_events, refresh_warehouses, refresh_exception_suppliers
WITH mails AS (
    SELECT * FROM usable_events
    QUALIFY row_number() OVER (PARTITION BY address, item_id ORDER BY logged_at DESC, event_id DESC) = 1
),
series AS (
    SELECT * FROM mails
    WHERE outcome <> 'deferred'
    QUALIFY bool_and(outcome = 'bounced') OVER (PARTITION BY address ORDER BY logged_at DESC, event_id DESC)
),
named AS (
    SELECT lower(trim(unnest(split(email, ';')), ' ')) AS address, warehouse, supplier_id
    FROM (SELECT * FROM refresh_warehouses UNION ALL BY NAME SELECT * FROM refresh_exception_suppliers)
)
SELECT
    address,
    count(*) AS bounces,
    min(logged_at) AS failing_since,
    (SELECT max(logged_at) FROM mails m WHERE m.address = s.address AND outcome = 'delivered') AS last_delivered_at,
    (SELECT string_agg(DISTINCT warehouse, ',' ORDER BY warehouse) FROM named n WHERE n.address = s.address) AS warehouses,
    (SELECT count(DISTINCT supplier_id) FROM named n WHERE n.address = s.address) AS suppliers
FROM series s
GROUP BY address
HAVING count(*) >= 3
