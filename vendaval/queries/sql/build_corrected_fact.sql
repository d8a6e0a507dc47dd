WITH records AS (
    SELECT * EXCLUDE (raw) REPLACE (
        if(regexp_full_match(order_date, '\d\d/\d\d/\d{4}'),
           concat_ws('-', order_date[7:], order_date[4:5], order_date[:2]), order_date) AS order_date,
        if(regexp_full_match(quantity, '\d+[.,]00?'),
           regexp_extract(quantity, '\d+'), quantity) AS quantity,
        if(lower(payment_status) = 'canceled', 'cancelled', payment_status) AS payment_status,
        if('%' IN discount_pct, replace(discount_pct, ',', '.'), discount_pct) AS discount_pct,
        CASE WHEN unit_price LIKE '%,%.%' THEN replace(unit_price, ',', '')
             WHEN regexp_full_match(unit_price, 'R\$[^,]*\.\d{3}') THEN replace(unit_price, '.', '')
             ELSE unit_price END AS unit_price
    )
    FROM (SELECT unnest(text) FROM ${typed_staging})
)
SELECT DISTINCT * EXCLUDE (raw, text) FROM ${priced_records}
