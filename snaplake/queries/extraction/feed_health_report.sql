WITH page_outcomes AS (
    SELECT feed_id, extract_date, page,
           first(objects IS NULL ORDER BY attempt) AS failed_first,
           bool_and(objects IS NULL) AS lost
    FROM page_requests
    GROUP BY ALL
), feed_pages AS (
    SELECT feed_id, count(*) FILTER (failed_first AND NOT lost) AS pages_recovered,
           count(*) FILTER (lost) AS pages_lost
    FROM page_outcomes
    GROUP BY ALL
), feed_requests AS (
    SELECT feed_id, count(*) AS requests, count(*) FILTER (objects IS NULL) AS failures,
           list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
    FROM page_requests
    GROUP BY feed_id
)
SELECT feed_id, requests, failures, pages_recovered, pages_lost, p95_ms
FROM feed_requests JOIN feed_pages USING (feed_id)
