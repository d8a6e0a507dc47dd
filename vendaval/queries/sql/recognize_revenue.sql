WITH valid AS MATERIALIZED (SELECT DISTINCT * FROM sales_archive WHERE len(${failed_rules}) = 0)
FROM ${with_revenue}
