-- The stored trips, and each delivered copy of a trip beyond the number stored.
WITH cleaned AS (
    SELECT record_no,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        trunc(passenger_count)::INTEGER AS passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), held AS (
    SELECT * EXCLUDE (id), count(*) AS copies_held FROM stored_trips GROUP BY ALL
), missing AS (
    SELECT cleaned.*
    FROM cleaned NATURAL LEFT JOIN held
    QUALIFY coalesce(copies_held, 0) < row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
        ORDER BY record_no
    )
)
SELECT * FROM stored_trips
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_trips) + row_number() OVER (ORDER BY record_no), * EXCLUDE (record_no)
FROM missing
