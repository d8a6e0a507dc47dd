WITH typed AS MATERIALIZED ${typed_distinct_staging},
measured AS (
    SELECT subject,
           [(SELECT count(*) FROM stg_sales_raw),
            (SELECT count(*) FROM stg_sales_raw) - (SELECT count(*) FROM typed),
            count(failed_rules),
            count(*) FILTER (payment_status = 'paid' AND NOT returned),
            sum(len(list_intersect(failed_rules, ['order_id', 'order_date']))),
            sum(len(list_intersect(failed_rules, ['quantity', 'unit_price', 'discount_pct', 'shipping_cost'])))
           ] AS counts
    FROM (VALUES ('fact'), ('unfiltered')) AS subjects(subject)
    LEFT JOIN typed ON subject = 'unfiltered' OR len(failed_rules) = 0
    GROUP BY subject
)
SELECT *, if(actual_value = expected_value, 'PASS', 'FAIL') AS validation_status
FROM (
    SELECT subject,
           unnest([1, 2, 3, 4, 5, 6]) AS validation_order,
           unnest(['raw_rows', 'exact_duplicate_rows', 'clean_rows', 'revenue_eligible_rows',
                   'null_required_fields', 'invalid_numeric_values']) AS validation_name,
           unnest([coalesce(n, 0) FOR n IN counts])::VARCHAR AS actual_value,
           unnest([5000, 1, 4998, 4895, 0, 0])::VARCHAR AS expected_value
    FROM measured
)
