-- The raw trip files, unchanged.
SELECT * FROM raw_trips
