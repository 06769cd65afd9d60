SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (objects IS NULL) AS failures, 5 * failures >= requests AS alert
FROM page_requests
GROUP BY window_start
