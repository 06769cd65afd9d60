SELECT event_type, user_id, count(*) AS count, CAST(ts AS DATE) AS process_date
FROM events
WHERE CAST(ts AS DATE) = (SELECT CAST(max(ts) AS DATE) FROM events)
GROUP BY event_type, user_id, CAST(ts AS DATE)
