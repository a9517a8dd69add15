-- Trips per hour of day.
SELECT hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count
FROM stored_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
ORDER BY ALL
