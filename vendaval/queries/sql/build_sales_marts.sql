WITH measured AS (
    SELECT [count(DISTINCT ${order_month}), count(DISTINCT product_category),
            count(DISTINCT (product_category, product_name)), count(DISTINCT (region, channel)),
            count(DISTINCT product_category)] AS sizes,
           sum(net_revenue) AS net,
           sum(recognized_net_revenue) AS recognized
    FROM ${build_sales_fact}
)
SELECT unnest(['agg_monthly_sales', 'agg_category_sales', 'agg_product_sales',
               'agg_region_channel_sales', 'agg_category_returns']) AS table_name,
       unnest(sizes) AS row_count,
       'one row per ' || unnest(['month', 'category', 'category and product', 'region and channel',
                                 'category']) AS expected_description,
       unnest([net, net, net, net, NULL]) AS net_revenue,
       unnest([recognized, recognized, recognized, recognized, NULL]) AS recognized_net_revenue
FROM measured
