WITH records AS (FROM stg_sales_raw UNION FROM ${feed_records})
SELECT * EXCLUDE (raw, text) FROM ${priced_records}
