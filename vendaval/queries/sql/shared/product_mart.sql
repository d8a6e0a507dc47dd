-- The product mart of `fact`.
SELECT product_category, product_name,
       sum(net_revenue) AS net_revenue,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS quantity_sold,
       sum(recognized_net_revenue) AS recognized_net_revenue
FROM fact
GROUP BY ALL
