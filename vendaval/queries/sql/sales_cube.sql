SELECT order_month, product_category, region, channel,
       sum(net_revenue) AS net_revenue,
       sum(recognized_net_revenue) AS recognized_net_revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (returned) AS returned_orders
FROM (SELECT *, ${order_month} AS order_month FROM ${build_sales_fact})
GROUP BY CUBE (order_month, product_category, region, channel)
HAVING count(*) > 0
