SELECT raw.order_id, raw.quantity FROM ${typed_staging} AS typed WHERE typed.quantity IS NULL
