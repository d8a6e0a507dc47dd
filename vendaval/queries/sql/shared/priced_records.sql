-- The valid rows of `records` with revenue, still carrying `raw` and `text`.
WITH valid AS MATERIALIZED (
    SELECT * EXCLUDE (failed_rules) FROM ${typed_records} WHERE len(failed_rules) = 0
)
FROM ${with_revenue}
