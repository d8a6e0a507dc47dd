SELECT column_name,
       if(data_type = 'VARCHAR', 'STRING', data_type) AS data_type,
       if(is_nullable, 'YES', 'NO') AS is_nullable,
       column_index::BIGINT AS ordinal_position
FROM duckdb_columns()
WHERE table_name = 'stg_sales_raw'
