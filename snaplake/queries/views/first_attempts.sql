-- Every due page with its first attempt, and whether all pages so far had records.
SELECT *, bool_and(state = 'good') OVER (PARTITION BY feed_id, extract_date ORDER BY page) AS landed
FROM (
    SELECT feed_id, extract_date, page, objects,
           CASE WHEN attempt IS NULL THEN 'missing' WHEN objects IS NULL THEN 'failed'
                WHEN len(objects) = 0 THEN 'empty' ELSE 'good' END AS state
    FROM due LEFT JOIN page_requests USING (feed_id, extract_date, page)
    QUALIFY row_number() OVER (PARTITION BY feed_id, extract_date, page ORDER BY attempt) = 1
)
