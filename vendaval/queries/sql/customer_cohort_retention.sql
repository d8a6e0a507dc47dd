WITH sales AS (
    SELECT *, min(${order_month}) OVER (PARTITION BY customer_id) AS cohort_month FROM ${identified_sales}
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       sum(net_revenue) AS net_revenue,
       active_customers / cohort_customers AS retention
FROM sales
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM sales GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3
