-- The table after loading every transfer file that has no bad line.
WITH split AS (
    SELECT *, string_split(line_text, ',') AS fields,
        list_transform(fields, lambda field: regexp_replace(field, '^"(.+)"$', '\1')) AS bare,
        list_transform(bare, lambda field: CASE
            WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND field NOT LIKE '0000%'
            THEN TRY_CAST(field AS TIMESTAMP) END) AS times,
        list_transform(bare, lambda field: CASE
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE))
                OR regexp_full_match(lower(field), '[+-]?inf(inity)?')
            THEN TRY_CAST(field AS DOUBLE) END) AS numbers
    FROM trip_csv_lines
), parsed AS (
    SELECT line_no, source_file, line_text, times[1] AS pickup_datetime, times[2] AS dropoff_datetime,
        CASE WHEN regexp_full_match(bare[3], '[+-]?\d+') THEN TRY_CAST(bare[3] AS INTEGER) END AS passenger_count,
        numbers[4] AS trip_distance, numbers[5] AS fare_amount, numbers[6] AS total_amount,
        CASE
            WHEN len(fields) <> 6 THEN 'field_count'
            WHEN fields[1] <> '' AND pickup_datetime IS NULL THEN 'pickup_datetime'
            WHEN fields[2] <> '' AND dropoff_datetime IS NULL THEN 'dropoff_datetime'
            WHEN fields[3] <> '' AND passenger_count IS NULL THEN 'passenger_count'
            WHEN fields[4] <> '' AND trip_distance IS NULL THEN 'trip_distance'
            WHEN fields[5] <> '' AND fare_amount IS NULL THEN 'fare_amount'
            WHEN fields[6] <> '' AND total_amount IS NULL THEN 'total_amount'
        END AS reason
    FROM split
)
SELECT row_number() OVER (ORDER BY line_no) AS id,
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM parsed
WHERE source_file NOT IN (SELECT source_file FROM parsed WHERE reason IS NOT NULL)
