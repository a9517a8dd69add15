-- Each file's trips that were picked up in another month than the file's.
SELECT source_file, file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    date_diff('month', tpep_pickup_datetime::DATE, file_month)::INTEGER AS months_late, count(*) AS trip_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM raw_trips
WHERE months_late <> 0
GROUP BY ALL
