SELECT payment_status, returned, count(*) AS typed_rows, count(*) FILTER (len(failed_rules) = 0) AS total_rows
FROM ${typed_distinct_staging}
GROUP BY ALL
