SELECT row_number() OVER (ORDER BY net_revenue DESC, product_name, product_category) AS place,
       * EXCLUDE (recognized_net_revenue)
FROM ${agg_product_sales}
QUALIFY place <= 3
