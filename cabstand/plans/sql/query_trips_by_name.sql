-- The figures of a table that is created, filled, reloaded and appended to.
WITH cleaned AS (
    SELECT file_month, tpep_pickup_datetime AS pickup_datetime, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), seen (stage, id, pickup_datetime, total_amount) AS (
    SELECT unnest(['created', 'stored', 'reloaded', 'appended']), NULL, NULL, NULL
    UNION ALL
    SELECT 'stored', id, pickup_datetime, total_amount FROM stored_trips
    UNION ALL
    SELECT 'reloaded', row_number() OVER (), pickup_datetime, total_amount
    FROM cleaned
    WHERE file_month < DATE '2025-02-01'
    UNION ALL
    SELECT 'appended', row_number() OVER (), pickup_datetime, total_amount FROM cleaned
)
SELECT stage, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
    min(pickup_datetime)::DATE AS min_date, max(pickup_datetime)::DATE AS max_date,
    coalesce(round(sum(total_amount), 2), 0) AS total_revenue
FROM seen
GROUP BY stage
