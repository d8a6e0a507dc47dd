WITH spellings AS (
    SELECT column_name, spelling, count(*) AS fact_rows, sum(net_revenue) AS net_revenue
    FROM ${build_sales_fact}
    UNPIVOT (spelling FOR column_name IN (region, channel, product_category, product_name, salesperson))
    GROUP BY ALL
)
SELECT column_name, spelling,
       first(spelling ORDER BY fact_rows DESC, spelling) OVER alike AS canonical,
       fact_rows, net_revenue
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name, regexp_replace(lower(strip_accents(spelling)), '[\t-\r\x{85}\pZ]+', ' ', 'g')
)
QUALIFY count(*) OVER alike > 1
