SELECT duplicates.*, total_rows AS clean_rows, revenue_eligible_rows
FROM ${profile_duplicates} AS duplicates POSITIONAL JOIN ${fact_summary}
