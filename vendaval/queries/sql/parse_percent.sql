SELECT raw.order_id, raw.discount_pct AS discount_raw, discount_pct FROM ${typed_staging}
