WITH held AS MATERIALIZED (FROM ${publish_validated_batches} WHERE NOT published),
messages AS MATERIALIZED (
    SELECT {'day': make_timestamp(epoch_us(received_at))::DATE, 'sender': source_system} AS batch, *
    FROM sales_feed
),
trimmed_records AS MATERIALIZED (
    WITH records AS (SELECT DISTINCT * EXCLUDE (message_id, received_at) FROM messages)
    SELECT text.raw.batch AS batch, unnest(text) FROM ${typed_records}
),
now_valid AS (
    WITH records AS (
        SELECT * EXCLUDE (raw) REPLACE (
            regexp_replace(order_date, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS order_date,
            regexp_replace(quantity, '^(\d+)[.,]00?$', '\1') AS quantity,
            if(lower(payment_status) = 'canceled', 'cancelled', payment_status) AS payment_status
        )
        FROM trimmed_records
    )
    SELECT raw.batch AS batch, count(*) AS valid_rows, sum(net_revenue) AS revenue
    FROM ${priced_records}
    GROUP BY ALL
)
SELECT batch_date, source_system, message_count, record_count, invalid_records AS invalid_before,
       record_count - coalesce(valid_rows, 0) AS invalid_after,
       5 * invalid_after <= record_count AS published,
       if(5 * invalid_after <= record_count, valid_rows, 0) AS published_rows,
       if(5 * invalid_after <= record_count, revenue, 0) AS published_net_revenue
FROM (SELECT batch, count(DISTINCT message_id) AS message_count FROM messages GROUP BY batch) AS sent
JOIN held ON sent.batch.day = batch_date AND sent.batch.sender IS NOT DISTINCT FROM source_system
LEFT JOIN now_valid ON now_valid.batch IS NOT DISTINCT FROM sent.batch
