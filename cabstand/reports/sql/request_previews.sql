-- Each request's first 20 trips, by pairing it with all its trips.
SELECT request_id, stored_trips.*
FROM filter_requests JOIN stored_trips ON pickup_datetime IS NOT NULL
    AND (start_date IS NULL OR end_date IS NULL OR pickup_datetime::DATE BETWEEN start_date AND end_date)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) <= 20
