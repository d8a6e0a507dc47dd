WITH records AS (
    SELECT * EXCLUDE (raw) REPLACE (
        if(regexp_full_match(order_date, '\d\d/\d\d/\d{4}'),
           concat_ws('-', order_date[7:], order_date[4:5], order_date[:2]), order_date) AS order_date,
        if(regexp_full_match(quantity, '\d+[.,]00?'),
           regexp_extract(quantity, '\d+'), quantity) AS quantity,
        if(lower(payment_status) = 'canceled', 'cancelled', payment_status) AS payment_status
    )
    FROM (SELECT unnest(text) FROM ${typed_distinct_staging} WHERE len(failed_rules) > 0)
)
SELECT * EXCLUDE (raw, text) FROM ${priced_records}
