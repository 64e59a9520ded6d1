-- uses: clean_snapshots, refresh_exception_suppliers, supplier_spellings
WITH listed AS (
    SELECT
        supplier_id,
        nullif(split_part(replace(supplier_id, '.', ''), '-', 1), '') AS base,
        nullif(regexp_replace(lower(strip_accents(name)), '[^a-z0-9]', '', 'g'), '') AS name_key
    FROM refresh_exception_suppliers
    WHERE supplier_id IS NOT NULL
)
SELECT
    s.supplier_id,
    l.supplier_id AS listed_id,
    count(*) FILTER (s.base = l.base) > 0 AS same_base,
    count(*) FILTER (s.name_key = l.name_key) > 0 AS same_name,
    (SELECT count(DISTINCT document) FROM clean_snapshots i WHERE i.supplier_id = s.supplier_id) AS documents
FROM supplier_spellings s JOIN listed l ON s.base = l.base OR s.name_key = l.name_key
WHERE s.supplier_id NOT IN (SELECT supplier_id FROM listed)
GROUP BY s.supplier_id, l.supplier_id
