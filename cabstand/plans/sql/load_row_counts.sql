-- Each file's rows read, dropped, ready and loaded, with its first and last id.
WITH loaded AS (
    SELECT record_no, row_number() OVER (ORDER BY record_no) AS id
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
)
SELECT source_file, count(*) AS rows_read, count(*) - count(id) AS rows_dropped, count(id) AS rows_ready,
    count(id) AS rows_loaded, min(id) AS first_id, max(id) AS last_id
FROM raw_trips LEFT JOIN loaded USING (record_no)
GROUP BY source_file
