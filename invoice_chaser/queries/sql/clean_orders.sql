-- Every order row after cleaning, beside its raw columns. An invalid date is null.
SELECT
    CASE
        WHEN regexp_full_match(trim(fecha, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND trim(fecha, ' ') >= '0001'
            THEN try_strptime(trim(fecha, ' '), '%Y/%m/%d')::DATE
    END AS order_date,
    nullif(trim(numero, ' '), '') AS order_no,
    nullif(trim(nit, ' '), '') AS supplier_id,
    nullif(trim(bodega, ' '), '') AS warehouse,
    *
FROM purchase_orders
