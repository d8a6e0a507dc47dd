-- Every staging row, typed.
WITH records AS (FROM stg_sales_raw)
FROM ${typed_records}
