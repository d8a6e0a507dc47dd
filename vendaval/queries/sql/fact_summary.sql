SELECT count(*) AS total_rows,
       count(*) FILTER (is_revenue_eligible) AS revenue_eligible_rows,
       min(order_date) AS min_order_date,
       max(order_date) AS max_order_date,
       count(DISTINCT ${order_month}) AS total_months,
       sum(COLUMNS(['net_revenue', 'recognized_net_revenue'])) AS "total_\0"
FROM ${build_sales_fact}
