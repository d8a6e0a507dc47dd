SELECT raw.order_id, raw.returned AS returned_raw, returned FROM ${typed_staging}
