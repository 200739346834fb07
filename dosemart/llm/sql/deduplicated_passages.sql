WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), passages AS (
    SELECT *, if(count(*) OVER onward = 35, string_agg(word, ' ') OVER onward, NULL) AS passage
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, bool_or(copies > 1) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) AS copies FROM passages)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
