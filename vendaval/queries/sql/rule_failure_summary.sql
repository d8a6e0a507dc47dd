WITH failures AS (
    SELECT unnest(failed_rules) AS rule_name, len(failed_rules) AS broken,
           to_json(text) AS written, to_json(typed) AS understood
    FROM ${typed_distinct_staging} AS typed
),
causes AS (
    SELECT rule_name, broken, (written ->> rule_name) ISNULL AS is_missing,
           (understood ->> rule_name) ISNULL AS is_null
    FROM failures
)
SELECT rule_name,
       count(*) FILTER (is_missing) AS missing_rows,
       count(*) FILTER (is_null AND NOT is_missing) AS unreadable_rows,
       count(*) FILTER (NOT is_null) AS out_of_range_rows,
       count(broken) AS failed_rows,
       count(*) FILTER (broken = 1) AS sole_failure_rows
FROM (SELECT unnest(${sales_columns}) AS rule_name)
LEFT JOIN causes USING (rule_name)
WHERE rule_name NOT IN ('customer_id', 'customer_name', 'state', 'salesperson')
GROUP BY rule_name
