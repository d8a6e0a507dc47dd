SELECT count(*) AS raw_rows FROM stg_sales_raw
