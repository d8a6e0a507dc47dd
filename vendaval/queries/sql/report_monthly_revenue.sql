SELECT * EXCLUDE (recognized_net_revenue, eligible_order_count) FROM ${agg_monthly_sales}
