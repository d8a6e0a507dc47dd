SELECT * EXCLUDE (raw, text, failed_rules) FROM ${typed_distinct_staging}
