SELECT order_id,
       any_value(payment_status ORDER BY changed_at DESC, update_id DESC) AS payment_status,
       any_value(returned ORDER BY changed_at DESC, update_id DESC) AS returned,
       max(changed_at) AS last_changed_at,
       count(*) AS update_count
FROM ${usable_updates}
GROUP BY order_id
