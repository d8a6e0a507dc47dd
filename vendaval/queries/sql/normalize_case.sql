SELECT raw.order_id, raw.state AS state_raw, state, raw.payment_status AS payment_status_raw, payment_status
FROM ${typed_staging}
