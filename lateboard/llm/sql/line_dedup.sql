WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER onward AS last,
        [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content != ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT doc_id, first, last FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
), removed AS (
    SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run
    FROM (SELECT DISTINCT doc_id, unnest(range(first, last + 1))::INTEGER AS number FROM later)
), spans AS (
    SELECT doc_id, list({'first': first, 'last': last} ORDER BY first) AS spans, sum(last - first + 1) AS n_removed
    FROM (SELECT doc_id, min(number) AS first, max(number) AS last FROM removed GROUP BY doc_id, run)
    GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text, coalesce(spans, []) AS removed_spans,
    coalesce(len(string_split(text, chr(10))), 0)::INTEGER AS n_lines, coalesce(n_removed, 0)::INTEGER AS n_removed_lines
FROM documents LEFT JOIN spans USING (doc_id) LEFT JOIN kept USING (doc_id)
