-- The merged table by date: all that a purge may leave in storage.
WITH deciding AS (
    SELECT *
    FROM trip_amendments
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY amended_at DESC, amendment_id DESC) = 1
), merged AS (
    SELECT id, pickup_datetime, total_amount FROM stored_trips WHERE id NOT IN (SELECT trip_id FROM deciding)
    UNION ALL
    SELECT trip_id, pickup_datetime, total_amount FROM deciding WHERE NOT withdrawn
)
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS rows_on_disk, count(*) AS live_rows,
    min(id) AS min_id, max(id) AS max_id, coalesce(round(sum(total_amount), 2), 0) AS total_revenue
FROM merged
GROUP BY pickup_date
