SELECT extract_date, feed_id, page, CAST(len(objects) AS INTEGER) AS record_count,
       objects[1] ->> 'id' AS first_id, objects[-1] ->> 'id' AS last_id
FROM first_attempts
WHERE landed
