WITH RECURSIVE sales AS MATERIALIZED ${identified_sales},
aliases AS (SELECT DISTINCT customer_id, state, lower(customer_name) AS name FROM sales),
links AS MATERIALIZED (
    SELECT DISTINCT one.customer_id AS source, other.customer_id AS target
    FROM aliases AS one JOIN aliases AS other USING (state, name)
),
reach(customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM sales
    UNION
    SELECT customer_id, target FROM reach JOIN links ON reached = source
)
SELECT customer_id, min(reached) AS master_customer_id, count(*) AS cluster_size,
       sum(revenue) AS cluster_net_revenue
FROM reach
JOIN (SELECT customer_id AS reached, sum(net_revenue) AS revenue FROM sales GROUP BY ALL) USING (reached)
GROUP BY customer_id
