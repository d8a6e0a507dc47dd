-- The monthly mart of `fact`.
SELECT ${order_month} AS order_month,
       sum(net_revenue) AS net_revenue,
       count(DISTINCT order_id) AS order_count,
       sum(recognized_net_revenue) AS recognized_net_revenue,
       count(DISTINCT order_id) FILTER (is_revenue_eligible) AS eligible_order_count
FROM fact
GROUP BY ALL
