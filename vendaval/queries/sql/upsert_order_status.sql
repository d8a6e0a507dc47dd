WITH updated AS (
    SELECT fact.*,
           coalesce(latest.payment_status, fact.payment_status) AS new_status,
           coalesce(latest.returned, fact.returned) AS new_returned
    FROM ${build_sales_fact} AS fact
    LEFT JOIN ${stream_order_status} AS latest USING (order_id)
)
SELECT * EXCLUDE (new_status, new_returned) REPLACE (
           new_status AS payment_status,
           new_returned AS returned,
           new_status = 'paid' AND NOT new_returned AS is_revenue_eligible,
           if(new_status = 'paid' AND NOT new_returned, net_revenue, 0) AS recognized_net_revenue
       ),
       (new_status, new_returned) <> (updated.payment_status, updated.returned) AS was_changed
FROM updated
