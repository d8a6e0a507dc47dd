-- Every distinct staging row, typed.
WITH records AS (SELECT DISTINCT * FROM stg_sales_raw)
FROM ${typed_records}
