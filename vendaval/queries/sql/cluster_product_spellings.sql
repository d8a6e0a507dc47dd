-- Two names are one edit apart if what they share at the start and at the end leaves at most one
-- character of the longer one. Such names agree in their first or last ten characters unless short.
WITH RECURSIVE names AS MATERIALIZED (
    SELECT product_name, lower(product_name) AS name, length(name) AS size,
           count(*) AS fact_rows, sum(net_revenue) AS revenue
    FROM ${build_sales_fact}
    GROUP BY product_name
),
candidates AS MATERIALIZED (
    SELECT a.product_name AS source, b.product_name AS target, a.name AS one, b.name AS other,
           greatest(a.size, b.size) AS longer
    FROM names AS a JOIN names AS b ON b.size BETWEEN a.size - 1 AND a.size + 1
    WHERE a.size <= 20 OR left(a.name, 10) = left(b.name, 10) OR right(a.name, 10) = right(b.name, 10)
),
links AS MATERIALIZED (
    SELECT source, target
    FROM candidates
    WHERE list_bool_or([left(one, n) = left(other, n) AND right(one, longer - n - 1) = right(other, longer - n - 1)
                        FOR n IN range(longer)])
),
reach(start, reached) AS (
    SELECT product_name, product_name FROM names
    UNION
    SELECT start, target FROM reach JOIN links ON reached = source
)
SELECT start AS product_name,
       any_value(fact_rows) FILTER (reached = start) AS fact_rows,
       first(reached ORDER BY names.fact_rows DESC, reached) AS canonical_name,
       count(*) AS cluster_size,
       sum(revenue) AS cluster_net_revenue
FROM reach JOIN names ON reached = names.product_name
GROUP BY start
