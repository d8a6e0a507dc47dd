SELECT raw.order_id, raw.quantity AS quantity_raw, quantity FROM ${typed_staging}
