-- Every distance and fare within the default caps.
SELECT trip_distance, fare_amount
FROM stored_trips
WHERE pickup_datetime IS NOT NULL
    AND trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND fare_amount <= 150
