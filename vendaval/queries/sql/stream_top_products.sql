SELECT channel,
       row_number() OVER (PARTITION BY channel ORDER BY sum(net_revenue) DESC, product_name, product_category)
           AS place,
       product_category, product_name,
       sum(net_revenue) AS net_revenue,
       sum(quantity)::BIGINT AS quantity_sold
FROM ${stream_clean_sales}
GROUP BY channel, product_category, product_name
QUALIFY place <= 3
