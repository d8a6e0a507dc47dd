WITH cells AS (
    SELECT unnest(['order_date', 'quantity', 'unit_price', 'discount_pct', 'shipping_cost']) AS column_name,
           unnest([raw.order_date, raw.quantity, raw.unit_price, raw.discount_pct, raw.shipping_cost]) AS value,
           unnest([order_date ISNULL, quantity ISNULL, unit_price ISNULL, discount_pct ISNULL,
                   shipping_cost ISNULL]) AS unreadable
    FROM ${typed_staging}
)
SELECT column_name,
       value.regexp_replace('\pL+', 'a', 'g').regexp_replace('[0-9]+', '9', 'g') AS shape,
       count(*) AS total_rows,
       count(*) FILTER (unreadable) AS unreadable_rows,
       min(value) AS example
FROM cells
GROUP BY ALL
