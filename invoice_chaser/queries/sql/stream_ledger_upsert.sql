-- uses: record_notices
SELECT * FROM record_notices
