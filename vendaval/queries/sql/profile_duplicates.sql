SELECT coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       count(*) AS unique_raw_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS exact_duplicate_rows
FROM ${dedup_exact}
