-- Each trip's pickup date.
SELECT id, pickup_datetime::DATE AS pickup_date FROM stored_trips
