SELECT product_category,
       stored.total_orders AS aggregate_total_orders, fresh.total_orders AS recalculated_total_orders,
       stored.returned_orders AS aggregate_returned_orders,
       fresh.returned_orders AS recalculated_returned_orders,
       stored.return_rate_pct AS aggregate_return_rate_pct,
       fresh.return_rate_pct AS recalculated_return_rate_pct,
       if(stored = fresh, 'PASS', 'FAIL') AS validation_status
FROM ${agg_category_returns} AS stored
JOIN (WITH fact AS ${merge_feed_into_fact} FROM ${returns_mart}) AS fresh USING (product_category)
