SELECT feed_id, extract_date, page, CAST(attempts AS INTEGER) AS attempts, last_status
FROM best_answers
QUALIFY record_count IS NULL
    AND count(*) FILTER (record_count = 0)
        OVER (PARTITION BY feed_id, extract_date ORDER BY page) = 0
