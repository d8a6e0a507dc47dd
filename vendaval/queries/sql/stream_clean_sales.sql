WITH records AS (SELECT DISTINCT * FROM ${feed_records})
SELECT * EXCLUDE (raw, text) FROM ${priced_records}
