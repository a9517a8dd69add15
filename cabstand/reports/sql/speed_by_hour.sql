-- Durations and speeds of believable trips for each hour of day.
SELECT hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count, avg(minutes) AS avg_minutes,
    median(minutes) AS median_minutes, sum(trip_distance) / sum(minutes / 60) AS avg_mph
FROM (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS minutes FROM stored_trips)
WHERE minutes > 0 AND minutes <= 180 AND trip_distance > 0 AND trip_distance <= 30
GROUP BY pickup_hour
