SELECT product_category, region, channel,
       count(*) AS total_rows,
       count(DISTINCT order_id) AS order_count,
       min(order_date) AS min_order_date,
       max(order_date) AS max_order_date
FROM sales_archive
GROUP BY ALL
