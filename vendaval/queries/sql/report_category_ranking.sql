SELECT * EXCLUDE (recognized_net_revenue) FROM ${agg_category_sales}
