-- The six raw columns that a load needs.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM raw_trips
