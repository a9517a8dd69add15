-- Trips per passenger count, the unknown count last.
SELECT passenger_count, count(*) AS trip_count FROM stored_trips GROUP BY ALL ORDER BY passenger_count NULLS LAST
