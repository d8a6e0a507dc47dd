SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS order_count,
           sum(net_revenue) AS net_revenue
    FROM ${identified_sales}
    GROUP BY customer_id
)
