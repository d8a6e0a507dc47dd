WITH lines AS (
    SELECT false AS is_new, * FROM ${build_sales_fact}
    UNION ALL
    SELECT true, * EXCLUDE (raw, text)
    FROM (WITH records AS (FROM ${feed_records} EXCEPT FROM stg_sales_raw) FROM ${priced_records})
),
by_mart AS (
    SELECT *,
           unnest(['agg_monthly_sales', 'agg_category_sales', 'agg_product_sales',
                   'agg_region_channel_sales', 'agg_category_returns']) AS table_name,
           unnest([left(order_date::VARCHAR, 7), product_category, product_category, region,
                   product_category]) AS label,
           unnest(['', '', product_name, channel, '']) AS sublabel
    FROM lines
)
SELECT table_name, label, sublabel,
       if(table_name <> 'agg_category_returns',
          sum(COLUMNS(['net_revenue', 'recognized_net_revenue'])), NULL) AS "\0",
       count(DISTINCT order_id) AS order_count,
       if(table_name = 'agg_category_returns', count(DISTINCT order_id) FILTER (returned), NULL)
           AS returned_orders,
       bool_or(is_new) AS refreshed
FROM by_mart
GROUP BY table_name, label, sublabel
