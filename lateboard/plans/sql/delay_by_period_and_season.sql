SELECT factor, ordinal, label, count(arrival_delay) AS n_rows, avg(arrival_delay) AS mean_delay
FROM (VALUES
    ('day_period', 1, 'overnight'), ('day_period', 2, 'morning'),
    ('day_period', 3, 'afternoon'), ('day_period', 4, 'evening'),
    ('season', 1, 'spring'), ('season', 2, 'summer'), ('season', 3, 'autumn'), ('season', 4, 'winter')
) AS lines (factor, ordinal, label)
LEFT JOIN {{build_feature_table}} ON label IN (day_period, season)
GROUP BY factor, ordinal, label
