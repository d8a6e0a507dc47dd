WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch_us(raw.received_at) / 21600e6) - unnest([0, 1, 2, 3])) * 21600)
                  AS window_start
    FROM ${typed_messages}
)
SELECT window_start, raw.source_system,
       count(*) AS message_count,
       count(*) FILTER (len(failed_rules) > 0) AS invalid_messages,
       count(*) - count(order_date) AS unreadable_dates,
       count(*) - count(quantity) AS unreadable_quantities,
       invalid_messages >= 5 AND 5 * invalid_messages > message_count AS alert
FROM windowed
GROUP BY 1, 2
