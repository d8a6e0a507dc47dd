WITH RECURSIVE
words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM words
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT here, there
    FROM (SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = here
    JOIN sizes b ON b.doc_id = there
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reachable JOIN links ON other = here
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
