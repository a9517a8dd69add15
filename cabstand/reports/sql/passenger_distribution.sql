-- Trips per known passenger count.
SELECT passenger_count, count(*) AS trip_count
FROM stored_trips
WHERE pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
GROUP BY ALL
ORDER BY ALL
