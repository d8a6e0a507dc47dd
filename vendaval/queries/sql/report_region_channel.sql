SELECT * EXCLUDE (recognized_net_revenue) FROM ${agg_region_channel_sales}
