WITH counts AS (SELECT is_delayed, count(*) AS n_rows FROM {{build_feature_table}} GROUP BY is_delayed)
SELECT
    is_delayed,
    n_rows,
    round_even(n_rows * 10000 / sum(n_rows) OVER (), 0) / 10000 AS share,
    printf('%.2f%%', share * 100) AS percent_text,
    row_number() OVER (ORDER BY n_rows DESC, is_delayed)::INT AS frequency_rank
FROM counts
