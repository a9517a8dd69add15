-- After the last batch: each pickup date's figures over all complete trips.
WITH complete AS (
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
)
SELECT pickup_datetime::DATE AS trip_date, count(*) AS total_trips,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    coalesce(round(sum(total_amount), 2), 0) AS total_revenue
FROM complete
GROUP BY trip_date
