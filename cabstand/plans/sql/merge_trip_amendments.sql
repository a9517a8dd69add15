-- The stored trips after each one's latest amendment.
WITH deciding AS (
    SELECT *
    FROM trip_amendments
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY amended_at DESC, amendment_id DESC) = 1
)
SELECT * FROM stored_trips WHERE id NOT IN (SELECT trip_id FROM deciding)
UNION ALL
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM deciding
WHERE NOT withdrawn
