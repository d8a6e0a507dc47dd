-- The returns mart of `fact`.
SELECT product_category,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (returned) AS returned_orders,
       round(100 * (returned_orders / total_orders) * 100) / 100 AS return_rate_pct
FROM fact
GROUP BY ALL
