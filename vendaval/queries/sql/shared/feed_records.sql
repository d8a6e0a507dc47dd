-- The sales columns of the feed.
SELECT * EXCLUDE (message_id, received_at, source_system) FROM sales_feed
