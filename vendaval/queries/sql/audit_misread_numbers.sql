WITH flagged AS MATERIALIZED (
    WITH records AS (SELECT DISTINCT * FROM stg_sales_raw)
    SELECT unnest(raw), net_revenue, row_number() OVER () AS line,
           ',' IN text.discount_pct AND '%' IN text.discount_pct AS comma_percent,
           text.unit_price LIKE '%,%.%' AS comma_thousands,
           text.unit_price LIKE 'R$%' AND ',' NOT IN text.unit_price
               AND regexp_matches(text.unit_price, '\.\d{3}$') AS dot_thousands
    FROM ${priced_records}
    WHERE comma_percent OR comma_thousands OR dot_thousands
),
corrected AS (
    WITH records AS (
        SELECT * REPLACE (
            if(comma_percent, replace(discount_pct, ',', '.'), discount_pct) AS discount_pct,
            CASE WHEN comma_thousands THEN replace(unit_price, ',', '')
                 WHEN dot_thousands THEN replace(unit_price, '.', '')
                 ELSE unit_price END AS unit_price
        )
        FROM flagged
    )
    SELECT raw.line, net_revenue AS corrected_net_revenue FROM ${priced_records}
)
SELECT regexp_replace(order_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS order_id,
       unit_price AS unit_price_raw, discount_pct AS discount_raw,
       comma_percent, comma_thousands, dot_thousands, net_revenue, corrected_net_revenue
FROM flagged LEFT JOIN corrected USING (line)
