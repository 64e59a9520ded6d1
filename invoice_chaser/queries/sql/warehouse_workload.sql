-- uses: build_worklist, refresh_warehouses
WITH named AS (
    SELECT document, route, warehouse FROM build_worklist WHERE route = 1 AND warehouse IS NOT NULL
    UNION
    SELECT document, route, unnest(string_split(warehouse, ',')) FROM build_worklist WHERE route = 3
),
shares AS (
    SELECT
        warehouse,
        bool_or(route = 1) AS on_first,
        bool_or(route = 3) AS on_third,
        1 / count(*) OVER (PARTITION BY document) AS part
    FROM named
    GROUP BY document, warehouse
)
SELECT
    warehouse,
    EXISTS (SELECT 1 FROM refresh_warehouses w WHERE w.warehouse = s.warehouse) AS listed,
    count(*) FILTER (on_first) AS by_order,
    count(*) FILTER (on_third) AS by_supplier,
    count(*) AS documents,
    sum(part) AS shared_load
FROM shares s
GROUP BY warehouse
