-- The rows of `records` with typed sales columns, the whole original row as `raw`, the trimmed text
-- as `text`, and the validity rules that each breaks.
WITH trimmed AS (
    SELECT records AS raw,
           nullif(regexp_replace(
               COLUMNS(['order_id', 'order_date', 'customer_id', 'customer_name', 'region', 'state',
                        'channel', 'product_category', 'product_name', 'quantity', 'unit_price',
                        'discount_pct', 'shipping_cost', 'payment_status', 'returned', 'salesperson']),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS "\0"
    FROM records
),
numerals AS (
    SELECT *,
           trimmed AS text,
           [TRY_CAST(replace(regexp_replace(amount, if(',' IN amount, '[^0-9,-]', '[^0-9.-]'), '', 'g'),
                             ',', '.').regexp_extract('^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(38, 9))
            FOR amount IN [unit_price, shipping_cost]] AS amounts,
           TRY_CAST(if('%' IN discount_pct,
                       regexp_replace(discount_pct, '[^0-9.-]', '', 'g'),
                       replace(discount_pct, ',', '.'))
                    .regexp_extract('^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(38, 9)) AS figure
    FROM trimmed
),
typed AS (
    SELECT * EXCLUDE (amounts, figure) REPLACE (
        if(order_date NOT LIKE '0000%',
           TRY_CAST(regexp_extract(order_date, '^\d{4}-\d\d?-\d\d?$') AS DATE), NULL) AS order_date,
        upper(state) AS state,
        TRY_CAST(regexp_extract(quantity, '^[+-]?\d+$') AS BIGINT) AS quantity,
        amounts[1] AS unit_price,
        amounts[2] AS shipping_cost,
        if('%' IN discount_pct,
           (sign(figure) * ((replace(abs(figure)::VARCHAR, '.', '')::HUGEINT + 50) // 100))
               ::DECIMAL(38, 0) * 0.000000001,
           figure) AS discount_pct,
        lower(payment_status) AS payment_status,
        if(lower(returned) IN ('true', 'false'), lower(returned) = 'true', NULL) AS returned
    )
    FROM numerals
)
SELECT *, ${failed_rules} AS failed_rules FROM typed
