WITH records AS MATERIALIZED (
    SELECT DISTINCT make_timestamp(epoch_us(received_at))::DATE AS batch_date,
           * EXCLUDE (message_id, received_at)
    FROM sales_feed
),
outcomes AS (
    SELECT batch_date, source_system, true AS is_record, NULL AS net_revenue FROM records
    UNION ALL
    SELECT raw.batch_date, raw.source_system, false, net_revenue FROM ${priced_records}
)
SELECT batch_date, source_system,
       count(*) FILTER (is_record) AS record_count,
       record_count - count(net_revenue) AS invalid_records,
       5 * invalid_records <= record_count AS published,
       if(published, count(net_revenue), 0) AS published_rows,
       if(published, sum(net_revenue), 0) AS published_net_revenue
FROM outcomes
GROUP BY batch_date, source_system
