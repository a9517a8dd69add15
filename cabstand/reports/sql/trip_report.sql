-- All seven panels under the default filters.
WITH trips AS (
    SELECT * FROM stored_trips WHERE pickup_datetime IS NOT NULL
), distances AS (
    SELECT trip_distance AS distance FROM trips WHERE trip_distance BETWEEN 0 AND 30
), span AS (
    SELECT coalesce(min(distance) - CASE WHEN min(distance) = max(distance) THEN 0.5 ELSE 0 END, 0) AS lo,
        coalesce(max(distance) + CASE WHEN min(distance) = max(distance) THEN 0.5 ELSE 0 END, 1) AS hi
    FROM distances
), bins AS (
    SELECT bin::INTEGER AS bin, lo + bin * ((hi - lo) / 30) AS bin_start,
        CASE WHEN bin = 29 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 30) END AS bin_end
    FROM (SELECT *, unnest(range(30)) AS bin FROM span)
), histogram AS (
    SELECT bin, bin_start, bin_end, count(distance) AS trip_count
    FROM bins LEFT JOIN distances ON distance >= bin_start AND (distance < bin_end OR bin = 29)
    GROUP BY ALL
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
    UNION ALL
    SELECT 'distance', bin::VARCHAR, trip_count FROM histogram
    UNION ALL (
        SELECT 'scatter', id::VARCHAR, fare_amount
        FROM trips
        WHERE trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND fare_amount <= 150
        ORDER BY trips.id
        LIMIT 5000
    )
    UNION ALL (SELECT 'preview', id::VARCHAR, total_amount FROM trips ORDER BY trips.id LIMIT 20)
)
SELECT * FROM panels WHERE EXISTS (SELECT 1 FROM trips)
