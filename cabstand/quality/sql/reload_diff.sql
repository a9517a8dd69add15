-- Per pickup date, the rows that a full refresh would keep, remove and add.
WITH cleaned AS (
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        trunc(passenger_count)::INTEGER AS passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), sides AS (
    SELECT pickup_datetime, 'old' AS side FROM stored_trips
    UNION ALL
    SELECT pickup_datetime, 'new' FROM cleaned
    UNION ALL
    SELECT pickup_datetime, 'both' FROM (SELECT * EXCLUDE (id) FROM stored_trips INTERSECT ALL SELECT * FROM cleaned)
)
SELECT pickup_datetime::DATE AS trip_date, count(*) FILTER (side = 'old') AS old_rows,
    count(*) FILTER (side = 'new') AS new_rows, count(*) FILTER (side = 'both') AS unchanged_rows,
    old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM sides
GROUP BY trip_date
