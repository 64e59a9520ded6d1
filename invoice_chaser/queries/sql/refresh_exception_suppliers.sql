SELECT
    nullif(trim(nit, ' '), '') AS supplier_id,
    nullif(trim(nombre, ' '), '') AS name,
    nullif(trim(correo, ' '), '') AS email
FROM exception_suppliers
