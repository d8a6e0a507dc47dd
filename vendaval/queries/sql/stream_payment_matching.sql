WITH pending AS (
    SELECT order_id, min(raw.received_at) AS pending_since
    FROM ${typed_messages}
    WHERE len(failed_rules) = 0 AND payment_status = 'pending'
    GROUP BY order_id
)
SELECT order_id, pending_since,
       min(changed_at) FILTER (
           payment_status = 'paid'
           AND epoch_us(changed_at) - epoch_us(pending_since) BETWEEN -3600000000 AND 72 * 3600000000
       ) AS paid_at,
       paid_at ISNULL AS overdue
FROM pending LEFT JOIN ${usable_updates} USING (order_id)
GROUP BY order_id, pending_since
