WITH rejected AS ${dq_rejected_rows}
SELECT 'volume' AS section, item, total FROM ${dq_volume_summary} UNPIVOT (total FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'nulls', unnest(['null_order_id', 'null_order_date', 'null_quantity', 'null_unit_price',
                        'null_discount_pct', 'null_net_revenue']), 0
UNION ALL
SELECT 'ranges', unnest(['invalid_quantity', 'invalid_unit_price', 'invalid_discount',
                         'invalid_shipping_cost']), 0
UNION ALL
SELECT 'values', payment_status || '/' || returned, total_rows
FROM ${dq_value_combinations}
WHERE total_rows > 0
UNION ALL
SELECT 'rejected', reason, (SELECT count(*) FROM rejected WHERE rejection_reason = reason)
FROM (VALUES ('invalid_quantity'), ('invalid_date')) AS reasons(reason)
