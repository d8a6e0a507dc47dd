-- The marts built afresh from all that was received before the `moment` in `cutoff`.
WITH sales_feed AS (FROM main.sales_feed WHERE epoch_us(received_at) < (SELECT moment FROM cutoff)),
status_updates AS (FROM main.status_updates WHERE epoch_us(received_at) < (SELECT moment FROM cutoff)),
updated AS (
    SELECT sold.* REPLACE (coalesce(latest.payment_status, sold.payment_status) AS payment_status,
                           coalesce(latest.returned, sold.returned) AS returned)
    FROM ${merge_feed_into_fact} AS sold
    LEFT JOIN ${stream_order_status} AS latest USING (order_id)
),
fact AS (
    SELECT * REPLACE (
        payment_status = 'paid' AND NOT returned AS is_revenue_eligible,
        if(payment_status = 'paid' AND NOT returned, net_revenue, 0) AS recognized_net_revenue
    )
    FROM updated
)
FROM ${mart_listing}
