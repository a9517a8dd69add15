-- The figures for every combination of pickup date, hour and passenger count.
SELECT grouping(trip_date, pickup_hour, passenger_count)::INTEGER AS rolled_up,
    trip_date, pickup_hour, passenger_count, count(*) AS total_trips,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    coalesce(round(sum(total_amount), 2), 0) AS total_revenue
FROM (SELECT *, pickup_datetime::DATE AS trip_date, hour(pickup_datetime)::INTEGER AS pickup_hour FROM stored_trips)
WHERE pickup_datetime IS NOT NULL
GROUP BY CUBE (trip_date, pickup_hour, passenger_count)
HAVING count(*) > 0
