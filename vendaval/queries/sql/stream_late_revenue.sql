WITH records AS (
    SELECT * EXCLUDE (message_id, received_at, source_system),
           make_timestamp(epoch_us(min(received_at)))::DATE AS arrival_date
    FROM (FROM sales_feed UNION ALL BY NAME FROM stg_sales_raw)
    GROUP BY ALL
    HAVING count(message_id) = count(*)
)
SELECT ${order_month} AS order_month, raw.arrival_date,
       count(*) AS new_rows,
       sum(net_revenue) AS net_revenue,
       max(raw.arrival_date - order_date)::INT AS max_days_late,
       bool_and(raw.arrival_date > last_day(order_date)) AS after_month_end
FROM ${priced_records}
GROUP BY 1, 2
