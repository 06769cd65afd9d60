SELECT extract_date, id, count(*) AS occurrences, count(DISTINCT (feed_id, line_no)) AS line_count,
       min(feed_id) AS first_feed_id, first(line_no ORDER BY feed_id, line_no) AS first_line_no
FROM raw_records
WHERE id IS NOT NULL
GROUP BY extract_date, id
HAVING count(*) >= 2
