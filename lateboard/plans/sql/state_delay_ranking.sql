WITH features AS {{build_feature_table}}, states AS (
    SELECT
        origin_state, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate,
        count(flight_number) AS n_flights,
        row_number() OVER (ORDER BY mean_delay DESC, origin_state)::INT AS mean_rank
    FROM features
    WHERE origin_state IS NOT NULL
    GROUP BY origin_state
    HAVING n_flights >= (SELECT least(10000, count(*) / 500) FROM features)
), worst AS (
    SELECT origin_state, row_number() OVER (ORDER BY delay_rate DESC, origin_state)::INT AS top20_rate_rank
    FROM states
    WHERE mean_rank <= 20
)
SELECT *, count(*) OVER () AS n_states FROM states LEFT JOIN worst USING (origin_state)
