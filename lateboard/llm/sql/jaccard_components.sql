WITH RECURSIVE words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    )
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward, lead(word, 4) OVER onward
    ) AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b, n_common, x.n_shingles + y.n_shingles - n_common AS n_either
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_common >= 80 * n_either
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
    coalesce((SELECT min(b) FROM links WHERE a = doc_id AND n_common = n_either), doc_id) AS representative
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
