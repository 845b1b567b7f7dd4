SELECT band_no, band, count(*) AS n_rows, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate
FROM {{build_feature_table}}
JOIN (VALUES
    (1, '1-5', 1, 5), (2, '6-10', 6, 10), (3, '11-15', 11, 15),
    (4, '16-20', 16, 20), (5, '21-30', 21, 30), (6, '30+', 31, 100)
) AS bands (band_no, band, fewest, most) ON flights_same_hour_origin BETWEEN fewest AND most
GROUP BY band_no, band
