-- Every stored row and counting amendment, with its number and the span in which it held.
WITH counting AS (
    SELECT *
    FROM trip_amendments
    QUALIFY row_number() OVER (PARTITION BY trip_id, amended_at ORDER BY amendment_id DESC) = 1
), events AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, false AS withdrawn FROM stored_trips
    UNION ALL BY NAME
    SELECT trip_id AS id, amended_at AS valid_from, * EXCLUDE (trip_id, amended_at, amendment_id) FROM counting
)
SELECT id, (count(*) FILTER (NOT withdrawn) OVER in_order)::INTEGER AS version,
    valid_from, lead(valid_from) OVER in_order AS valid_to,
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM events
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT withdrawn
