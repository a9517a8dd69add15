-- Each trip's pickup hour.
SELECT id, hour(pickup_datetime)::INTEGER AS pickup_hour FROM stored_trips
