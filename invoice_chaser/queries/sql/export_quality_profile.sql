WITH cells AS (
    SELECT
        column_name,
        raw,
        trim(raw, ' ') AS trimmed,
        CASE
            WHEN regexp_full_match(trim(raw, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND trim(raw, ' ') >= '0001'
                THEN try_strptime(trim(raw, ' '), '%Y/%m/%d')::DATE
        END AS as_date
    FROM invoice_export UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(raw) AS null_values,
    count(*) FILTER (trimmed = '') AS blank_values,
    count(*) FILTER (trimmed <> '' AND trimmed <> raw) AS padded_values,
    count(DISTINCT nullif(trimmed, '')) AS distinct_values,
    max(length(raw))::INTEGER AS max_length,
    count(*) FILTER (trimmed <> '' AND CASE
        WHEN column_name IN ('fecha_documento', 'vence_documento', 'fecha_pedido') THEN as_date IS NULL
        WHEN column_name LIKE 'estado%' THEN lower(trimmed) NOT IN ('a', 'p', 'e', '.')
        WHEN column_name = 'forma_pago' THEN lower(trimmed) NOT IN ('credito', 'contado')
    END) AS invalid_values
FROM cells
GROUP BY column_name
