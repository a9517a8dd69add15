-- Every distance within the default cap.
SELECT trip_distance FROM stored_trips WHERE pickup_datetime IS NOT NULL AND trip_distance BETWEEN 0 AND 30
