SELECT * EXCLUDE (net_revenue, is_revenue_eligible, recognized_net_revenue),
       count(*) AS copies,
       sum(net_revenue) - min(net_revenue) AS overstated_net_revenue
FROM ${build_sales_fact}
GROUP BY ALL
HAVING copies > 1
