-- Each date's trips that fail a plausibility check.
WITH checked AS (
    SELECT pickup_datetime::DATE AS trip_date,
        (
            pickup_datetime IS NULL OR dropoff_datetime IS NULL OR passenger_count IS NULL
            OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount)
        ) IS NOT FALSE AS gap,
        dropoff_datetime <= pickup_datetime AS duration,
        passenger_count <= 0 AS passengers,
        NOT isnan(trip_distance) AND (trip_distance <= 0 OR trip_distance > 30) AS distance,
        NOT isnan(fare_amount) AND (fare_amount <= 0 OR fare_amount > 150) AS fare,
        total_amount < 0 AS total
    FROM stored_trips
)
SELECT trip_date, count(*) AS trip_count, count(*) FILTER (gap) AS missing_value,
    count(*) FILTER (duration) AS bad_duration, count(*) FILTER (passengers) AS no_passengers,
    count(*) FILTER (distance) AS bad_distance, count(*) FILTER (fare) AS bad_fare,
    count(*) FILTER (total) AS negative_total,
    count(*) FILTER (gap OR duration OR passengers OR distance OR fare OR total) AS flagged_trips
FROM checked
GROUP BY trip_date
