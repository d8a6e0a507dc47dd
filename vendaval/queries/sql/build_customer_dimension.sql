WITH days AS (
    SELECT customer_id, order_date, min(COLUMNS(['customer_name', 'region', 'state'])) AS "\0",
           count(*) AS fact_rows, sum(net_revenue) AS net_revenue
    FROM ${merge_feed_into_fact}
    WHERE customer_id <> 'CLI-00000000'
    GROUP BY customer_id, order_date
),
filled AS (
    SELECT customer_id, order_date, fact_rows, net_revenue,
           [last_value(customer_name IGNORE NULLS) OVER history,
            last_value(region IGNORE NULLS) OVER history,
            last_value(state IGNORE NULLS) OVER history] AS profile
    FROM days
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
),
starts AS (
    SELECT customer_id, profile, order_date AS valid_from
    FROM filled
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY order_date)
),
versions AS (
    SELECT customer_id, row_number() OVER history AS version, profile[1] AS customer_name,
           profile[2] AS region, profile[3] AS state, valid_from,
           lead(valid_from) OVER history AS valid_to
    FROM starts
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT versions.*, sum(fact_rows)::BIGINT AS fact_rows, sum(net_revenue) AS net_revenue
FROM versions JOIN days USING (customer_id)
WHERE order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL
