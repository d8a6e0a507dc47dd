SELECT ${order_month} AS order_month,
       count(*) FILTER (NOT is_corrected) AS reported_rows,
       count(*) FILTER (is_corrected) AS corrected_rows,
       sum(if(is_corrected, 0, net_revenue)) AS reported_net_revenue,
       sum(if(is_corrected, net_revenue, 0)) AS corrected_net_revenue,
       sum(if(is_corrected, net_revenue, -net_revenue)) AS difference
FROM (
    SELECT false AS is_corrected, * FROM ${build_sales_fact}
    UNION ALL
    SELECT true, * FROM ${build_corrected_fact}
)
GROUP BY ALL
