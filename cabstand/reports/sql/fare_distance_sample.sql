-- The distance and fare of the 5,000 qualifying trips that were loaded first.
SELECT trip_distance, fare_amount
FROM stored_trips
WHERE pickup_datetime IS NOT NULL
    AND trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND fare_amount <= 150
ORDER BY id
LIMIT 5000
