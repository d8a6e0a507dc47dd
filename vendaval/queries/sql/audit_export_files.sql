WITH measured AS (
    SELECT file_id,
           count(*) FILTER (line_no <> 1 AND len(fields) = 16) AS loaded,
           count(*) FILTER (line_no <> 1) - loaded AS malformed,
           count(*) FILTER (line_no = 1 AND fields = ${sales_columns}) = 1 AS standard
    FROM ${split_lines}
    GROUP BY file_id
)
SELECT file_id, file_name, declared_rows,
       coalesce(loaded, 0) AS loaded_rows,
       coalesce(malformed, 0) AS malformed_lines,
       coalesce(standard, false) AS header_ok,
       CASE WHEN file_name IS NULL THEN 'unlogged'
            WHEN file_id NOT IN (SELECT file_id FROM export_lines) THEN 'missing'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN malformed_lines > 0 THEN 'malformed'
            WHEN declared_rows <> loaded_rows THEN 'count_mismatch'
            ELSE 'ok' END AS verdict
FROM (SELECT file_id FROM export_files UNION SELECT file_id FROM export_lines)
LEFT JOIN export_files USING (file_id)
LEFT JOIN measured USING (file_id)
