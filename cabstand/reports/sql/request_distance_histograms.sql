-- Each request's distance histogram, by pairing it with all its trips.
WITH distances AS (
    SELECT request_id, count(*) AS trips,
        CASE WHEN trip_distance BETWEEN 0 AND coalesce(max_distance, 30) THEN trip_distance END AS distance
    FROM filter_requests JOIN stored_trips ON pickup_datetime IS NOT NULL
        AND (start_date IS NULL OR end_date IS NULL OR pickup_datetime::DATE BETWEEN start_date AND end_date)
    GROUP BY ALL
), spans AS (
    SELECT request_id,
        coalesce(min(distance) - CASE WHEN min(distance) = max(distance) THEN 0.5 ELSE 0 END, 0) AS lo,
        coalesce(max(distance) + CASE WHEN min(distance) = max(distance) THEN 0.5 ELSE 0 END, 1) AS hi
    FROM distances
    GROUP BY request_id
), bins AS (
    SELECT request_id, bin::INTEGER AS bin, lo + bin * ((hi - lo) / 30) AS bin_start,
        CASE WHEN bin = 29 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 30) END AS bin_end
    FROM (SELECT *, unnest(range(30)) AS bin FROM spans)
)
SELECT request_id, bin, bin_start, bin_end,
    coalesce(sum(trips) FILTER (distance >= bin_start AND (distance < bin_end OR bin = 29)), 0)::BIGINT AS trip_count
FROM bins JOIN distances USING (request_id)
GROUP BY ALL
