-- The stored trips outside January 2025, and the delivered trips picked up within it.
WITH cleaned AS (
    SELECT record_no,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        trunc(passenger_count)::INTEGER AS passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
)
SELECT * FROM stored_trips WHERE date_trunc('month', pickup_datetime) IS DISTINCT FROM DATE '2025-01-01'
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_trips) + row_number() OVER (ORDER BY record_no), * EXCLUDE (record_no)
FROM cleaned
WHERE date_trunc('month', pickup_datetime) = DATE '2025-01-01'
