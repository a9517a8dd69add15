-- The daily summary of the stored trips and the later deliveries, made in one go.
WITH complete AS (
    SELECT file_month,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), trips AS (
    SELECT pickup_datetime, trip_distance, fare_amount, total_amount, false AS is_new FROM stored_trips
    UNION ALL
    SELECT pickup_datetime, trip_distance, fare_amount, total_amount, true
    FROM complete
    WHERE file_month >= DATE '2025-02-01'
)
SELECT pickup_datetime::DATE AS trip_date, count(*) AS total_trips, count(*) FILTER (is_new) AS new_trips,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    coalesce(round(sum(total_amount), 2), 0) AS total_revenue
FROM trips
WHERE pickup_datetime IS NOT NULL
GROUP BY trip_date
