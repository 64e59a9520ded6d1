-- uses: supplier_spellings
WITH RECURSIVE links AS (
    SELECT a.supplier_id, b.supplier_id AS other FROM supplier_spellings a JOIN supplier_spellings b USING (base)
    UNION
    SELECT a.supplier_id, b.supplier_id FROM supplier_spellings a JOIN supplier_spellings b USING (name_key)
),
reach AS (
    SELECT supplier_id, supplier_id AS other FROM supplier_spellings
    UNION
    SELECT r.supplier_id, l.other FROM reach r JOIN links l ON l.supplier_id = r.other
)
SELECT supplier_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY supplier_id
