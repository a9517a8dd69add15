-- The table after loading the archive's files and then the current ones.
WITH layouts AS (
    SELECT 1 AS layout, record_no, tpep_pickup_datetime, tpep_dropoff_datetime,
        passenger_count::DOUBLE AS passenger_count, trip_distance::DOUBLE AS trip_distance,
        fare_amount::DOUBLE AS fare_amount, total_amount::DOUBLE AS total_amount
    FROM archive_trips
    UNION ALL
    SELECT 2, record_no, tpep_pickup_datetime, tpep_dropoff_datetime,
        passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
)
SELECT row_number() OVER (ORDER BY layout, record_no) AS id,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    trunc(passenger_count)::INTEGER AS passenger_count, trip_distance, fare_amount, total_amount
FROM layouts
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
