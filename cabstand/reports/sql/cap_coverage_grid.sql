-- The trips kept at every position of the two sliders, counted position by position.
WITH trips AS (
    SELECT * FROM stored_trips WHERE pickup_datetime IS NOT NULL
), positions AS (
    SELECT range::INTEGER AS max_distance, unnest(range(20, 301, 5))::INTEGER AS max_fare FROM range(5, 51)
), kept AS (
    SELECT max_distance, max_fare,
        (SELECT count(*) FROM trips WHERE trip_distance BETWEEN 0 AND max_distance) AS histogram_trips,
        (
            SELECT count(*)
            FROM trips
            WHERE trip_distance > 0 AND trip_distance <= max_distance AND fare_amount > 0 AND fare_amount <= max_fare
        ) AS scatter_trips
    FROM positions
)
SELECT *, scatter_trips / nullif((SELECT count(*) FROM trips), 0) AS scatter_share FROM kept
