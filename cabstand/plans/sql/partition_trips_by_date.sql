-- What each pickup date's folder holds.
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, min(id) AS min_id, max(id) AS max_id,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM stored_trips
GROUP BY ALL
