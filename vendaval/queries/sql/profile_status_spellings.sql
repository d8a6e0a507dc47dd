SELECT payment_status, count(*) AS total_rows, rank() OVER (ORDER BY count(*) DESC) AS place
FROM stg_sales_raw
GROUP BY payment_status
