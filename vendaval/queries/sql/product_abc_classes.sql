WITH ranked AS (
    SELECT product_category, product_name, net_revenue,
           row_number() OVER best_first AS place,
           sum(net_revenue) OVER best_first AS cumulative_revenue,
           sum(net_revenue) OVER () AS total
    FROM ${agg_product_sales}
    WINDOW best_first AS (ORDER BY net_revenue DESC, product_name, product_category)
)
SELECT * EXCLUDE (total),
       CASE WHEN cumulative_revenue - net_revenue < 0.80 * total THEN 'A'
            WHEN cumulative_revenue - net_revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
