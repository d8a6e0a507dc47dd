WITH loaded AS MATERIALIZED (FROM export_files JOIN ${stream_ingest_csv} USING (file_id)),
versions AS (
    SELECT file_name,
           first(file_id ORDER BY received_at, file_id) AS first_file_id,
           last(file_id ORDER BY received_at, file_id) AS current_file_id
    FROM loaded
    GROUP BY file_name
    HAVING first_file_id <> current_file_id
),
earlier AS (
    SELECT * EXCLUDE (file_id, received_at, declared_rows)
    FROM loaded
    WHERE file_id IN (SELECT first_file_id FROM versions)
),
later AS (
    SELECT * EXCLUDE (file_id, received_at, declared_rows)
    FROM loaded
    WHERE file_id IN (SELECT current_file_id FROM versions)
),
changes AS (
    SELECT file_name, 0 AS change FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT file_name, -1 FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT file_name, 1 FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT versions.*,
       count(*) FILTER (change = 0) AS unchanged_rows,
       count(*) FILTER (change = -1) AS removed_rows,
       count(*) FILTER (change = 1) AS added_rows
FROM versions JOIN changes USING (file_name)
GROUP BY ALL
