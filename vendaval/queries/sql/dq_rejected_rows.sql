SELECT raw.order_id, raw.order_date, raw.product_name, raw.quantity, raw.unit_price, raw.discount_pct,
       if(typed.quantity ISNULL, 'invalid_quantity', 'invalid_date') AS rejection_reason
FROM ${typed_distinct_staging} AS typed
WHERE typed.quantity ISNULL OR typed.order_date ISNULL
