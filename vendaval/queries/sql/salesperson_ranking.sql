SELECT *, rank() OVER (PARTITION BY order_month, region ORDER BY net_revenue DESC) AS place
FROM (
    SELECT ${order_month} AS order_month, region, salesperson,
           sum(net_revenue) AS net_revenue,
           sum(recognized_net_revenue) AS recognized_net_revenue,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (returned) AS returned_orders,
           ${average_ticket} AS average_ticket
    FROM ${build_sales_fact}
    WHERE salesperson NOTNULL
    GROUP BY ALL
)
