-- Every due page with the size of its first successful attempt, if it has one.
SELECT feed_id, extract_date, page,
       arg_min(len(objects), attempt) FILTER (objects IS NOT NULL) AS record_count,
       min(logged_at) FILTER (objects IS NOT NULL) AS arrival,
       count(attempt) AS attempts,
       last(status ORDER BY attempt) AS last_status
FROM due LEFT JOIN page_requests USING (feed_id, extract_date, page)
GROUP BY ALL
