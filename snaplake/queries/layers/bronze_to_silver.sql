SELECT * EXCLUDE (feed_id, extract_date, line_no, pos, object), extract_date - 1 AS process_date
FROM raw_rows
WHERE extract_date IN (SELECT extract_date FROM complete_dates)
