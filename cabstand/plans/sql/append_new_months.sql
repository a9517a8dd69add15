-- The stored trips, followed by the deliveries after January 2025.
WITH cleaned AS (
    SELECT record_no, file_month,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        trunc(passenger_count)::INTEGER AS passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
)
SELECT * FROM stored_trips
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_trips) + row_number() OVER (ORDER BY file_month, record_no),
    * EXCLUDE (record_no, file_month)
FROM cleaned
WHERE file_month >= DATE '2025-02-01'
