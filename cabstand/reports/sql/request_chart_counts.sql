-- Each request's hourly, daily and passenger charts, by pairing it with all its trips.
WITH bars AS (
    SELECT request_id, unnest(['hour', 'day', 'passengers']) AS panel,
        unnest([hour(pickup_datetime)::VARCHAR, pickup_datetime::DATE::VARCHAR, passenger_count::VARCHAR]) AS item
    FROM filter_requests JOIN stored_trips ON pickup_datetime IS NOT NULL
        AND (start_date IS NULL OR end_date IS NULL OR pickup_datetime::DATE BETWEEN start_date AND end_date)
)
SELECT request_id, panel, item, count(*) AS trip_count FROM bars WHERE item IS NOT NULL GROUP BY ALL
