WITH products AS (
    SELECT ${order_month} AS order_month, region, product_category, product_name,
           sum(net_revenue) AS net_revenue, count(DISTINCT order_id) AS order_count,
           sum(quantity)::BIGINT AS quantity_sold
    FROM ${build_sales_fact}
    GROUP BY ALL
)
SELECT order_month, region,
       row_number() OVER (peers ORDER BY net_revenue DESC, product_name, product_category) AS place,
       * EXCLUDE (order_month, region),
       net_revenue::DOUBLE / nullif(sum(net_revenue) OVER peers, 0) AS revenue_share
FROM products
WINDOW peers AS (PARTITION BY order_month, region)
QUALIFY place <= 3
