WITH answers AS (
    SELECT feed_id, extract_date, page,
           arg_min(objects, attempt) FILTER (objects IS NOT NULL) AS objects
    FROM due LEFT JOIN page_requests USING (feed_id, extract_date, page)
    GROUP BY ALL
), complete AS (
    SELECT feed_id, extract_date,
           coalesce(min(page) FILTER (len(objects) = 0) - 1, max(page)) AS last_page
    FROM answers
    GROUP BY feed_id, extract_date
    HAVING coalesce(min(page) FILTER (objects IS NULL) > last_page, true)
), first_pull AS (
    SELECT feed_id, extract_date, count(*) FILTER (landed) AS pages FROM first_attempts GROUP BY ALL
), repaired AS (
    SELECT * FROM complete JOIN first_pull USING (feed_id, extract_date) WHERE last_page > pages
), stored AS (
    SELECT extract_date, feed_id, page, objects, true AS is_repaired
    FROM answers JOIN repaired USING (feed_id, extract_date)
    WHERE page <= last_page
    UNION ALL
    SELECT extract_date, feed_id, page, objects, false
    FROM first_attempts ANTI JOIN repaired USING (feed_id, extract_date)
    WHERE landed
)
SELECT extract_date, feed_id, page, CAST(len(objects) AS INTEGER) AS record_count,
       objects[1] ->> 'id' AS first_id, is_repaired
FROM stored
