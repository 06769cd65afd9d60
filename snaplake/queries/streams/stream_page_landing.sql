SELECT feed_id, extract_date, page, attempt, CAST(len(objects) AS INTEGER) AS record_count,
       objects[1] ->> 'id' AS first_id
FROM page_requests
WHERE len(objects) > 0
QUALIFY attempt = min(attempt) OVER (PARTITION BY feed_id, extract_date, page)
