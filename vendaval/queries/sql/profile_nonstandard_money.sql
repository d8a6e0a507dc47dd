SELECT order_id, unit_price FROM stg_sales_raw WHERE translate(unit_price, '0123456789.-', '') <> ''
