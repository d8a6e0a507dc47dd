SELECT file_name, loaded.*
FROM ${stream_ingest_csv} AS loaded
JOIN export_files USING (file_id)
QUALIFY rank() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
