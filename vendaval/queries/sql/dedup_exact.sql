SELECT *, count(*) AS copies FROM stg_sales_raw GROUP BY ALL
