WITH sums AS (
    SELECT sum(net_revenue) AS net, sum(recognized_net_revenue) AS recognized,
           (SELECT total_net_revenue FROM ${fact_summary}) AS stale
    FROM ${merge_feed_into_fact}
)
SELECT *, aggregate_value - fact_value AS difference, if(difference = 0, 'PASS', 'FAIL') AS validation_status
FROM (
    SELECT unnest([1, 2, 3, 4, 5]) AS validation_order,
           unnest(['monthly_net', 'category_net', 'product_net', 'region_channel_net',
                   'monthly_recognized']) AS validation_name,
           unnest([net, net, net, net, recognized]) AS fact_value,
           unnest([net, net, stale, stale, recognized]) AS aggregate_value
    FROM sums
)
