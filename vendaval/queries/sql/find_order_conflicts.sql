SELECT order_id, column_name, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       count(*) AS line_count, sum(net_revenue) AS net_revenue
FROM (SELECT * REPLACE (order_date::VARCHAR AS order_date) FROM ${build_sales_fact})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_date, customer_id, region, channel, payment_status))
GROUP BY ALL
HAVING distinct_values > 1
