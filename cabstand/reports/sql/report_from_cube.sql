-- The four panels that the cube answers for a date range, taken here from the trips themselves.
WITH trips AS (
    SELECT * FROM stored_trips WHERE pickup_datetime::DATE BETWEEN DATE '2024-11-10' AND DATE '2025-01-24'
), kpis AS (
    SELECT count(*)::DOUBLE AS total_trips,
        coalesce(round(TRY_CAST(printf('%.15g', favg(fare_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
            avg(fare_amount), 0) AS avg_fare,
        coalesce(round(TRY_CAST(printf('%.15g', favg(trip_distance)) AS DECIMAL(38, 15)), 2)::DOUBLE,
            avg(trip_distance), 0) AS avg_distance,
        coalesce(round(TRY_CAST(printf('%.15g', fsum(total_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
            sum(total_amount), 0) AS total_revenue
    FROM trips
), panels (panel, item, figure) AS (
    SELECT 'kpi', * FROM (UNPIVOT kpis ON COLUMNS(*))
    UNION ALL
    SELECT 'hour', hour(pickup_datetime)::VARCHAR, count(*) FROM trips GROUP BY ALL
    UNION ALL
    SELECT 'day', pickup_datetime::DATE::VARCHAR, count(*) FROM trips GROUP BY ALL
    UNION ALL
    SELECT 'passengers', passenger_count::VARCHAR, count(*) FROM trips WHERE passenger_count IS NOT NULL GROUP BY ALL
)
SELECT * FROM panels WHERE EXISTS (SELECT 1 FROM trips)
