WITH merged AS {{upsert_flight_revisions}}, earlier AS {{congestion_features}}, later AS (
    WITH flights AS (SELECT * EXCLUDE (revision_id, action) FROM merged) SELECT * FROM {{congestion_features}}
)
SELECT
    row_id,
    CASE WHEN earlier.row_id IS NULL THEN 'added' WHEN later.row_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    earlier.flights_same_hour_origin AS old_flights_same_hour_origin,
    later.flights_same_hour_origin AS new_flights_same_hour_origin,
    earlier.route_popularity AS old_route_popularity,
    later.route_popularity AS new_route_popularity
FROM earlier FULL JOIN later USING (row_id)
WHERE change_kind != 'changed'
    OR old_flights_same_hour_origin IS DISTINCT FROM new_flights_same_hour_origin
    OR old_route_popularity IS DISTINCT FROM new_route_popularity
