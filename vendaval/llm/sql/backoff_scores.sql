WITH
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id,
                 regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x20\x09-\x0D]+') AS words
          FROM documents)
),
ngrams AS (
    SELECT *, lag(word) OVER running AS back1, lag(word, 2) OVER running AS back2
    FROM words
    WINDOW running AS (PARTITION BY doc_id ORDER BY place)
),
counted_elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
           count(back1) OVER (PARTITION BY word, back1)
               - count(back1) OVER (PARTITION BY word, back1, doc_id) AS c2,
           count(back2) OVER (PARTITION BY word, back1, back2)
               - count(back2) OVER (PARTITION BY word, back1, back2, doc_id) AS c3
    FROM ngrams
),
scored AS (
    SELECT doc_id,
           least(place, 3) - (c1 > 0)::INT - (c2 > 0)::INT - (c3 > 0)::INT AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER running
                WHEN c2 > 0 THEN c2 / lag(c1) OVER running
                ELSE greatest(c1, 1) / greatest(c0, 1) END AS share
    FROM counted_elsewhere
    WINDOW running AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       count(share) AS n_words,
       coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(share * pow(0.4, backoffs))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
