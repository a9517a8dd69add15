-- Trips per pickup date.
SELECT pickup_datetime::DATE AS trip_date, count(*) AS trip_count
FROM stored_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
ORDER BY ALL
