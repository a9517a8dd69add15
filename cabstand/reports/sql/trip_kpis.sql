-- The four headline figures, rounded to 15 significant digits and then to two decimals.
SELECT count(*) AS total_trips,
    coalesce(round(TRY_CAST(printf('%.15g', favg(fare_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        avg(fare_amount), 0) AS avg_fare,
    coalesce(round(TRY_CAST(printf('%.15g', favg(trip_distance)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        avg(trip_distance), 0) AS avg_distance,
    coalesce(round(TRY_CAST(printf('%.15g', fsum(total_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        sum(total_amount), 0) AS total_revenue
FROM stored_trips
WHERE pickup_datetime IS NOT NULL
