SELECT raw.order_id, raw.region AS region_raw, region, raw.product_name AS product_name_raw, product_name
FROM ${typed_staging}
