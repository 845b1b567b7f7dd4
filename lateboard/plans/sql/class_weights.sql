SELECT
    row_id,
    is_delayed,
    count(*) OVER () / (count(DISTINCT is_delayed) OVER () * count(*) OVER (PARTITION BY is_delayed))
        AS balanced_weight,
    if(is_delayed = 0, 1, sum(1 - is_delayed) OVER () / sum(is_delayed) OVER ()) AS ratio_weight
FROM {{build_feature_table}}
