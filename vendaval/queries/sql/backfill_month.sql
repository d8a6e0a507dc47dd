WITH staged AS MATERIALIZED ${build_sales_fact},
versions AS (
    SELECT false AS is_after, * FROM staged
    UNION ALL SELECT true, * FROM staged WHERE ${order_month} <> '2024-12-01'
    UNION ALL SELECT true, * FROM ${merge_feed_into_fact} WHERE ${order_month} = '2024-12-01'
)
SELECT ${order_month} AS order_month,
       count(*) FILTER (NOT is_after) AS rows_before,
       sum(if(is_after, 0, net_revenue)) AS net_revenue_before,
       count(*) FILTER (is_after) AS rows_after,
       sum(if(is_after, net_revenue, 0)) AS net_revenue_after
FROM versions
GROUP BY ALL
