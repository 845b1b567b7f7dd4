SELECT band_no, band, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate, count(flight_number) AS n_flights
FROM {{build_feature_table}}
JOIN (VALUES
    (1, '0-500', 0, 500), (2, '500-1K', 500, 1000), (3, '1K-1.5K', 1000, 1500),
    (4, '1.5K-2K', 1500, 2000), (5, '2K-3K', 2000, 3000), (6, '3K+', 3000, 6000)
) AS bands (band_no, band, above, up_to) ON distance > above AND distance <= up_to
GROUP BY band_no, band
