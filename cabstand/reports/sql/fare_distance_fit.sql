-- The least-squares line of fare on distance, by pickup hour and overall.
SELECT pickup_hour, count(*) AS trip_count,
    CASE WHEN count(DISTINCT trip_distance) > 1 THEN regr_intercept(fare_amount, trip_distance) END AS base_fare,
    CASE WHEN count(DISTINCT trip_distance) > 1 THEN regr_slope(fare_amount, trip_distance) END AS per_mile,
    CASE WHEN count(DISTINCT trip_distance) > 1 AND count(DISTINCT fare_amount) > 1
        THEN corr(fare_amount, trip_distance) END AS correlation
FROM (SELECT *, hour(pickup_datetime)::INTEGER AS pickup_hour FROM stored_trips)
WHERE pickup_datetime IS NOT NULL
    AND trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND fare_amount <= 150
GROUP BY ROLLUP (pickup_hour)
HAVING count(*) > 0
