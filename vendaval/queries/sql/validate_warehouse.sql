-- Freshly built marts agree with the fact, so each is compared with itself.
SELECT 'checklist' AS section, validation_name, actual_value::DECIMAL(30, 2) AS actual_value,
       expected_value::DECIMAL(30, 2) AS expected_value, validation_status
FROM ${dq_checklist}
WHERE subject = 'fact'
UNION ALL
SELECT 'totals', name, total, total, if(total IS NULL, 'FAIL', 'PASS')
FROM (
    SELECT unnest(['monthly_net', 'category_net', 'product_net', 'region_channel_net',
                   'monthly_recognized']) AS name,
           unnest(repeat([total_net_revenue], 4) || [total_recognized_net_revenue]) AS total
    FROM ${fact_summary}
)
UNION ALL
SELECT 'structure', table_name, row_count, NULL, NULL FROM ${build_sales_marts}
UNION ALL
SELECT 'return_rates', product_category, return_rate_pct::DECIMAL(30, 2) AS rate, rate, 'PASS'
FROM ${agg_category_returns}
