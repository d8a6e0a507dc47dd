SELECT * EXCLUDE (unique_raw_rows) RENAME (clean_rows AS valid_clean_rows) FROM ${dq_volume_summary}
