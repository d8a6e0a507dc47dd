-- The rows of all five marts of `fact`, with null in the columns that a mart lacks.
SELECT table_name, label, sublabel,
       if(table_name <> 'agg_category_returns',
          sum(COLUMNS(['net_revenue', 'recognized_net_revenue'])), NULL) AS "\0",
       count(DISTINCT order_id) AS order_count,
       if(table_name = 'agg_category_returns', count(DISTINCT order_id) FILTER (returned), NULL)
           AS returned_orders,
       if(table_name = 'agg_monthly_sales', count(DISTINCT order_id) FILTER (is_revenue_eligible), NULL)
           AS eligible_order_count,
       if(table_name = 'agg_category_sales', ${average_ticket}, NULL) AS average_ticket,
       if(table_name = 'agg_product_sales', sum(quantity)::BIGINT, NULL) AS quantity_sold,
       round(100 * (returned_orders / order_count) * 100) / 100 AS return_rate_pct
FROM (
    SELECT *,
           unnest(['agg_monthly_sales', 'agg_category_sales', 'agg_product_sales',
                   'agg_region_channel_sales', 'agg_category_returns']) AS table_name,
           unnest([left(order_date::VARCHAR, 7), product_category, product_category, region,
                   product_category]) AS label,
           unnest(['', '', product_name, channel, '']) AS sublabel
    FROM fact
)
GROUP BY table_name, label, sublabel
