WITH lines AS ${split_lines},
headers AS (
    SELECT file_id,
           [lower(regexp_replace(name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
            FOR name IN fields] AS names
    FROM lines
    WHERE line_no = 1
),
well_formed AS (
    SELECT file_id, [lines.fields[list_position(names, wanted)] FOR wanted IN ${sales_columns}] AS fields
    FROM lines JOIN headers USING (file_id)
    WHERE line_no <> 1
      AND len(lines.fields) = len(names)
      AND list_bool_and([len([name FOR name IN names IF name = wanted]) = 1
                         FOR wanted IN ${sales_columns}])
)
FROM ${fields_as_columns}
