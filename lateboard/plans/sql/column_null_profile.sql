WITH layout AS (
    SELECT (row_number() OVER () - 1)::INT AS ordinal, column_name, column_type
    FROM (DESCRIBE SELECT * FROM {{build_feature_table}})
), counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM {{build_feature_table}})
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE n_present
)
SELECT
    ordinal,
    column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
    n_present,
    row_id - n_present AS n_null,
    round_even(n_null * 10000 / nullif(row_id, 0), 0) / 100 AS null_pct,
    CASE WHEN n_null > 0 THEN row_number() OVER (ORDER BY n_present, column_name) END::INT AS null_rank
FROM counts JOIN layout USING (column_name)
