-- For each request, the dates with trips within and around its selection.
WITH days AS (
    SELECT DISTINCT pickup_datetime::DATE AS day FROM stored_trips WHERE pickup_datetime IS NOT NULL
), selected AS (
    SELECT request_id, min_date, max_date,
        if(start_date IS NULL OR end_date IS NULL, min_date, start_date) AS selected_start,
        if(start_date IS NULL OR end_date IS NULL, max_date, end_date) AS selected_end
    FROM filter_requests, (SELECT min(day) AS min_date, max(day) AS max_date FROM days)
)
SELECT *, (SELECT count(*) FROM days WHERE day BETWEEN selected_start AND selected_end) AS days_with_trips,
    (SELECT max(day) FROM days WHERE day < selected_start) AS date_before,
    (SELECT min(day) FROM days WHERE day > selected_end) AS date_after
FROM selected
