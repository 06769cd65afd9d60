-- The rows of the snapshots that the daily refresh accepts.
WITH landed_objects AS (
    SELECT extract_date, unnest(objects) AS object FROM first_attempts WHERE landed
)
SELECT extract_date - 1 AS process_date,
       object ->> 'brewery_type' AS brewery_type, object ->> 'country' AS country
FROM landed_objects
WHERE extract_date IN (
    SELECT extract_date
    FROM (SELECT extract_date, unnest(json_keys(object)) AS field FROM landed_objects)
    JOIN record_fields USING (field)
    GROUP BY extract_date
    HAVING count(DISTINCT field) = 16
)
