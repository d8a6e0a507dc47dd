WITH fact AS MATERIALIZED ${build_sales_fact}
SELECT days.region, today AS order_date,
       sum(net_revenue) FILTER (fact.order_date = today) AS net_revenue,
       sum(net_revenue) FILTER (fact.order_date > today - 7) AS net_revenue_7d,
       count(DISTINCT order_id) AS orders_28d,
       count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT region, order_date AS today FROM fact) AS days
JOIN fact ON fact.region = days.region AND fact.order_date BETWEEN today - 27 AND today
GROUP BY 1, 2
