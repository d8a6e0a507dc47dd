WITH cells AS (FROM stg_sales_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
counted AS (
    SELECT *, count(*) AS n, regexp_full_match(value, '[\t-\r\x{85}\pZ]*') AS is_blank
    FROM cells
    GROUP BY column_name, value
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (is_blank), 0)::BIGINT AS blank_rows,
       coalesce(sum(n) FILTER (NOT is_blank AND regexp_matches(value, '^[\t-\r\x{85}\pZ]|[\t-\r\x{85}\pZ]$')),
                0)::BIGINT AS padded_rows,
       count(value) AS distinct_values,
       max(length(value)) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value NOTNULL) AS top_value,
       coalesce(max(n) FILTER (value NOTNULL), 0) AS top_value_rows
FROM (SELECT unnest(${sales_columns}) AS column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
