-- The first and last pickup date.
SELECT min(pickup_datetime::DATE) AS min_date, max(pickup_datetime::DATE) AS max_date FROM stored_trips
