-- Every date's trips and revenue before and after the amendments and the deliveries from February 2025 on.
WITH deciding AS (
    SELECT *
    FROM trip_amendments
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY amended_at DESC, amendment_id DESC) = 1
), cleaned AS (
    SELECT file_month, tpep_pickup_datetime AS pickup_datetime, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), entries (pickup_datetime, total_amount, kind) AS (
    SELECT pickup_datetime, total_amount, if(id IN (SELECT trip_id FROM deciding), 'out', 'kept') FROM stored_trips
    UNION ALL
    SELECT pickup_datetime, total_amount, 'in' FROM deciding WHERE NOT withdrawn
    UNION ALL
    SELECT pickup_datetime, total_amount, 'appended' FROM cleaned WHERE file_month >= DATE '2025-02-01'
)
SELECT pickup_datetime::DATE AS trip_date, count(*) FILTER (kind IN ('kept', 'out')) AS opening_trips,
    count(*) FILTER (kind = 'out') AS amended_out, count(*) FILTER (kind = 'in') AS amended_in,
    count(*) FILTER (kind = 'appended') AS appended_trips, count(*) FILTER (kind <> 'out') AS closing_trips,
    coalesce(round(sum(total_amount) FILTER (kind IN ('kept', 'out')), 2), 0) AS opening_revenue,
    coalesce(round(sum(total_amount) FILTER (kind <> 'out'), 2), 0) AS closing_revenue
FROM entries
WHERE pickup_datetime IS NOT NULL
GROUP BY trip_date
