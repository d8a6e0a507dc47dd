-- Every feed message once, typed.
WITH records AS (SELECT DISTINCT * FROM sales_feed)
FROM ${typed_records}
