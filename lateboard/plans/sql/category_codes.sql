WITH categories AS (
    UNPIVOT (
        SELECT coalesce(COLUMNS(['airline', 'origin_airport', 'destination_airport']), 'nan'), day_period, season
        FROM {{build_feature_table}}
    ) ON COLUMNS(*) INTO NAME feature VALUE category
)
SELECT
    feature,
    category,
    (CASE feature
        WHEN 'day_period' THEN list_position(['overnight', 'morning', 'evening', 'afternoon'], category)
        WHEN 'season' THEN list_position(['winter', 'autumn', 'spring', 'summer'], category)
        ELSE row_number() OVER (PARTITION BY feature ORDER BY category)
    END - 1)::INT AS category_code,
    count(*) AS n_rows
FROM categories
GROUP BY feature, category
