SELECT raw_rows,
       (SELECT count(*) FROM ${profile_schema}) AS column_count,
       unique_raw_rows, exact_duplicate_rows,
       (SELECT count(*) FROM ${profile_status_spellings}) AS status_spellings,
       (SELECT count(*) FROM ${profile_uncastable}) AS uncastable_quantity_rows,
       (SELECT count(*) FROM ${profile_nonstandard_money}) AS nonstandard_price_rows,
       (SELECT count(*) FROM ${profile_percent_symbol}) AS percent_discount_rows
FROM ${profile_duplicates}
