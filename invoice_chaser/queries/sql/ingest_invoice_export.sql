-- uses: clean_export
SELECT * FROM clean_export WHERE document_date BETWEEN DATE '2023-12-16' AND DATE '2024-01-15'
