SELECT raw.order_id, raw.order_date AS order_date_raw, order_date FROM ${typed_staging}
