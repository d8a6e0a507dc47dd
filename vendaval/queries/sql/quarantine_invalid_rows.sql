SELECT unnest(raw), failed_rules FROM ${typed_distinct_staging} WHERE len(failed_rules) > 0
