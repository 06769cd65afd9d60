SELECT extract_date, count(DISTINCT feed_id) AS feed_count, count(*) AS page_count,
       CAST(sum(len(objects)) AS BIGINT) AS record_total,
       extract_date = max(extract_date) OVER () AS is_latest
FROM parsed_lines
WHERE len(objects) > 0
GROUP BY extract_date
