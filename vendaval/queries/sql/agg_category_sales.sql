SELECT product_category,
       sum(net_revenue) AS net_revenue,
       count(DISTINCT order_id) AS order_count,
       ${average_ticket} AS average_ticket,
       sum(recognized_net_revenue) AS recognized_net_revenue
FROM ${build_sales_fact}
GROUP BY ALL
