-- Every delivered line with its `fields`, which are null if the quoting is broken.
WITH lines AS (
    SELECT file_id, line_no,
           if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS line
    FROM export_lines
    WHERE line_no = 1 OR NOT regexp_full_match(line_text, ' *')
),
pieces AS (SELECT *, regexp_extract_all(line, '("([^"]|"")*"|[^",][^,]*|),') AS found FROM lines)
SELECT file_id, line_no,
       if(array_to_string(found, '') = line,
          [nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '') FOR piece IN found],
          NULL) AS fields
FROM pieces
