SELECT raw.order_id, raw.unit_price AS unit_price_raw, unit_price,
       raw.shipping_cost AS shipping_cost_raw, shipping_cost
FROM ${typed_staging}
