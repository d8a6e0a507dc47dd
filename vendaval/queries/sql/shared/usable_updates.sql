-- Every status update once, typed, if it names an order, a time and a change.
WITH trimmed AS (
    SELECT DISTINCT update_id, received_at, changed_at,
           nullif(regexp_replace(COLUMNS(['order_id', 'payment_status', 'returned']),
                                 '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS "\0"
    FROM status_updates
),
typed AS (
    SELECT * REPLACE (
        nullif(regexp_extract(lower(payment_status), '^(paid|pending|cancelled)$'), '') AS payment_status,
        if(lower(returned) IN ('true', 'false'), lower(returned) = 'true', NULL) AS returned
    )
    FROM trimmed
)
FROM typed
WHERE order_id NOTNULL AND changed_at NOTNULL AND (payment_status NOTNULL OR returned NOTNULL)
