WITH stg_sales_raw AS MATERIALIZED ${ingest_sales_csv}
SELECT raw_rows,
       (SELECT count(*) FROM ${split_lines} WHERE line_no <> 1) - raw_rows AS malformed_lines,
       exact_duplicate_rows,
       unique_raw_rows - total_rows AS rejected_rows,
       total_rows AS clean_rows,
       revenue_eligible_rows, total_months, total_net_revenue, total_recognized_net_revenue,
       (SELECT sum(row_count)::BIGINT FROM ${build_sales_marts}) AS mart_rows,
       if(total_rows = 0, 5, 0)::BIGINT AS failed_reconciliations
FROM ${profile_duplicates} POSITIONAL JOIN ${fact_summary}
