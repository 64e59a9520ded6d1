-- Every export row as a snapshot row. An invalid date is null.
SELECT
    nullif(trim(tipo_documento, ' '), '') AS document_type,
    nullif(trim(numero_documento, ' '), '') AS document,
    CASE
        WHEN regexp_full_match(trim(fecha_documento, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
            AND trim(fecha_documento, ' ') >= '0001'
            THEN try_strptime(trim(fecha_documento, ' '), '%Y/%m/%d')::DATE
    END AS document_date,
    nullif(trim(vence_documento, ' '), '') AS due_date,
    lower(nullif(trim(forma_pago, ' '), '')) AS payment_form,
    nullif(trim(hora_documento, ' '), '') AS document_time,
    nullif(trim(nit_documento, ' '), '') AS supplier_id,
    nullif(trim(nombre, ' '), '') AS supplier_name,
    coalesce(trim(pedido, ' '), '') AS order_ref,
    nullif(trim(fecha_pedido, ' '), '') AS order_date,
    nullif(trim(ciudad_adquiriente, ' '), '') AS buyer_city,
    lower(nullif(trim(cufe, ' '), '')) AS invoice_uid,
    lower(nullif(trim(estado_acuse_dian, ' '), '')) AS ack,
    lower(nullif(trim(estado_recibo_dian, ' '), '')) AS receipt,
    lower(nullif(trim(estado_aceptacion_dian, ' '), '')) AS acceptance,
    lower(nullif(trim(estado_reclamo_dian, ' '), '')) AS claim,
    nullif(trim(id, ' '), '') AS source_id,
    nullif(trim(bodega, ' '), '') AS invoice_warehouse,
    TIMESTAMP '2024-01-15 18:00:00' AS inserted_at
FROM invoice_export
