SELECT * FROM {{build_feature_table}} ORDER BY row_id LIMIT 5
