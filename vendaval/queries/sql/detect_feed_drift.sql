WITH sides AS (
    SELECT false AS is_current, * FROM ${build_sales_fact}
    UNION ALL SELECT true, * FROM ${stream_clean_sales}
),
counted AS (
    SELECT column_name, value, count(*) FILTER (NOT is_current) AS before, count(*) FILTER (is_current) AS now
    FROM (SELECT * REPLACE (returned::VARCHAR AS returned) FROM sides)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (region, state, channel, product_category, payment_status, returned)
    )
    GROUP BY ALL
),
shares AS (
    SELECT *, (before + 0.5) / sum(before + 0.5) OVER same AS p, (now + 0.5) / sum(now + 0.5) OVER same AS q
    FROM counted
    WINDOW same AS (PARTITION BY column_name)
)
SELECT column_name, count(p) AS value_count,
       coalesce(sum(before), 0)::BIGINT AS baseline_rows,
       coalesce(sum(now), 0)::BIGINT AS current_rows,
       coalesce(sum((q - p) * ln(q / p)), 0) AS stability_index
FROM unnest(['region', 'state', 'channel', 'product_category', 'payment_status', 'returned'])
    AS watched(column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
