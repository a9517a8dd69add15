-- Each request's headline figures, by pairing it with all its trips.
SELECT request_id, count(id) > 0 AS has_data, count(id) AS total_trips,
    coalesce(round(TRY_CAST(printf('%.15g', favg(fare_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        avg(fare_amount), 0) AS avg_fare,
    coalesce(round(TRY_CAST(printf('%.15g', favg(trip_distance)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        avg(trip_distance), 0) AS avg_distance,
    coalesce(round(TRY_CAST(printf('%.15g', fsum(total_amount)) AS DECIMAL(38, 15)), 2)::DOUBLE,
        sum(total_amount), 0) AS total_revenue
FROM filter_requests LEFT JOIN stored_trips ON pickup_datetime IS NOT NULL
    AND (start_date IS NULL OR end_date IS NULL OR pickup_datetime::DATE BETWEEN start_date AND end_date)
GROUP BY request_id
