WITH fitted AS (
    SELECT product_category, count(*) AS fact_rows,
           fact_rows >= 30 AND count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1 AS can_fit,
           covar_pop(ln(quantity), discount_pct) / var_pop(discount_pct) AS slope,
           avg(ln(quantity)) - slope * avg(discount_pct) AS intercept,
           corr(ln(quantity), discount_pct) ** 2 AS r_squared
    FROM ${build_sales_fact}
    GROUP BY product_category
)
SELECT product_category, fact_rows, if(can_fit, COLUMNS(['slope', 'intercept', 'r_squared']), NULL) AS "\0"
FROM fitted
