-- After the last batch: pickups and revenue per district in the four windows around each pickup.
WITH complete AS (
    SELECT pickup_zone_id,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), windowed AS (
    SELECT district, total_amount,
        time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM complete LEFT JOIN city_zones ON zone_id = pickup_zone_id
)
SELECT window_start, district, count(*) AS trip_count, round(sum(total_amount), 2) AS total_revenue
FROM windowed
GROUP BY ALL
