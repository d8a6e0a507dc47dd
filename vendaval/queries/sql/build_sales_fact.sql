WITH records AS (SELECT DISTINCT * FROM stg_sales_raw)
SELECT * EXCLUDE (raw, text) FROM ${priced_records}
