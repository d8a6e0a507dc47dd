WITH well_formed AS (FROM ${split_lines} WHERE line_no <> 1 AND len(fields) = 16)
FROM ${fields_as_columns}
