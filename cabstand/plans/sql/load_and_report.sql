-- A load's row counts, with the date bounds and headline figures of the new table.
WITH cleaned AS (
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        trunc(passenger_count)::INTEGER AS passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
)
SELECT count(*) AS rows_ready, count(*) AS rows_loaded,
    min(pickup_datetime)::DATE AS min_date, max(pickup_datetime)::DATE AS max_date, count(*) AS total_trips,
    coalesce(round(TRY_CAST(printf('%.15g', favg(fare_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        avg(fare_amount), 0) AS avg_fare,
    coalesce(round(TRY_CAST(printf('%.15g', favg(trip_distance)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        avg(trip_distance), 0) AS avg_distance,
    coalesce(round(TRY_CAST(printf('%.15g', fsum(total_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        sum(total_amount), 0) AS total_revenue
FROM cleaned
