-- The closing in the year 1 knows no update and serves as the starting point.
WITH closings AS (
    SELECT ['0001-01-01', '2025-01-01', '2025-02-01', '2025-03-01', '2025-04-01']::DATE[] AS days
),
known AS (
    SELECT closing_date, order_id,
           any_value(payment_status ORDER BY changed_at DESC, update_id DESC) AS new_status,
           any_value(returned ORDER BY changed_at DESC, update_id DESC) AS new_returned
    FROM (SELECT *, unnest((SELECT days[2:] FROM closings)) AS closing_date FROM ${usable_updates})
    WHERE epoch_us(received_at) < epoch_us(closing_date)
    GROUP BY ALL
),
states AS (
    SELECT closing_date, ${order_month} AS order_month, order_id, net_revenue,
           coalesce(new_status, payment_status) = 'paid' AND NOT coalesce(new_returned, returned) AS eligible
    FROM (SELECT *, unnest((FROM closings)) AS closing_date FROM ${build_sales_fact})
    LEFT JOIN known USING (closing_date, order_id)
)
SELECT closing_date, order_month,
       sum(if(eligible, net_revenue, 0)) AS recognized_net_revenue,
       count(DISTINCT order_id) FILTER (eligible) AS eligible_order_count,
       recognized_net_revenue
           - lag(recognized_net_revenue) OVER (PARTITION BY order_month ORDER BY closing_date) AS restatement
FROM states
GROUP BY closing_date, order_month
QUALIFY restatement NOTNULL
