WITH copies AS (SELECT * EXCLUDE (row_id), count(*) AS n FROM {{clean_flights}} GROUP BY ALL)
SELECT
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(*) AS n_distinct,
    coalesce(sum(n - 1), 0)::BIGINT AS n_duplicates,
    count(*) FILTER (n > 1) AS n_repeated_groups
FROM copies
