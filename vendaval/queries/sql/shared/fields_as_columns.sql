-- The sixteen `fields` of `well_formed` lines under their column names.
SELECT file_id, fields[1] AS order_id, fields[2] AS order_date, fields[3] AS customer_id,
       fields[4] AS customer_name, fields[5] AS region, fields[6] AS state, fields[7] AS channel,
       fields[8] AS product_category, fields[9] AS product_name, fields[10] AS quantity,
       fields[11] AS unit_price, fields[12] AS discount_pct, fields[13] AS shipping_cost,
       fields[14] AS payment_status, fields[15] AS returned, fields[16] AS salesperson
FROM well_formed
