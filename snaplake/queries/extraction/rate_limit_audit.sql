SELECT feed_id, extract_date, count(*) AS requests,
       count(*) FILTER (pause < 500000) AS hasty_requests, min(pause) AS min_pause_us,
       count(*) FILTER (status = 429) AS throttled
FROM (
    SELECT *,
           epoch_us(requested_at)
           - lag(epoch_us(requested_at) + 1000 * CAST(coalesce(elapsed_ms, 0) AS BIGINT))
             OVER (PARTITION BY feed_id, extract_date ORDER BY requested_at, page, attempt) AS pause
    FROM page_requests
)
GROUP BY ALL
