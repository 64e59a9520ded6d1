SELECT
    nullif(trim(bodega, ' '), '') AS warehouse,
    nullif(trim(nombre, ' '), '') AS name,
    nullif(trim(sucursal, ' '), '') AS branch,
    nullif(trim(estado, ' '), '') AS state,
    nullif(trim(email, ' '), '') AS email,
    TIMESTAMP '2024-01-15 08:00:00' AS inserted_at
FROM warehouse_contacts
