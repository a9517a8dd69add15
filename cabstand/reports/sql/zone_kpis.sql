-- The figures of each pickup zone, with its names.
WITH complete AS (
    SELECT pickup_zone_id,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
)
SELECT pickup_zone_id, zone_name, district, count(*) AS total_trips,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    coalesce(round(sum(total_amount), 2), 0) AS total_revenue
FROM complete LEFT JOIN city_zones ON zone_id = pickup_zone_id
GROUP BY pickup_zone_id, zone_name, district
