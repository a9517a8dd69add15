-- After the last batch: the hourly, passenger and distance charts of all cleaned trips.
WITH cleaned AS (
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        trunc(passenger_count)::INTEGER AS passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), bars AS (
    SELECT 'hour' AS panel, hour(pickup_datetime)::INTEGER AS item FROM cleaned
    UNION ALL
    SELECT 'passengers', passenger_count FROM cleaned
    UNION ALL
    SELECT 'distance', least(floor(trip_distance), 29)::INTEGER FROM cleaned WHERE trip_distance BETWEEN 0 AND 30
)
SELECT panel, item, count(*) AS trip_count FROM bars GROUP BY ALL
