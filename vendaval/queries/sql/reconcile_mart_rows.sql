SELECT product_category, product_name,
       CASE WHEN stored.order_count ISNULL THEN 'missing'
            WHEN fresh.order_count ISNULL THEN 'orphan'
            ELSE 'different' END AS finding,
       stored.net_revenue AS stored_net_revenue, fresh.net_revenue AS current_net_revenue,
       stored.order_count AS stored_order_count, fresh.order_count AS current_order_count,
       coalesce(stored.net_revenue, 0) - coalesce(fresh.net_revenue, 0) AS difference
FROM ${agg_product_sales} AS stored
FULL JOIN (WITH fact AS ${merge_feed_into_fact} FROM ${product_mart}) AS fresh
    USING (product_category, product_name)
WHERE stored IS DISTINCT FROM fresh
