-- The six raw columns under their table names.
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    passenger_count, trip_distance, fare_amount, total_amount
FROM raw_trips
