-- uses: clean_snapshots
-- Each tax id in the snapshots with its base and the keys of its names.
SELECT DISTINCT
    supplier_id,
    nullif(split_part(replace(supplier_id, '.', ''), '-', 1), '') AS base,
    nullif(regexp_replace(lower(strip_accents(supplier_name)), '[^a-z0-9]', '', 'g'), '') AS name_key
FROM clean_snapshots
WHERE supplier_id IS NOT NULL
