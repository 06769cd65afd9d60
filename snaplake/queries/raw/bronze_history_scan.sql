SELECT * EXCLUDE (feed_id, extract_date, line_no, pos, object),
       extract_date, object IS NULL AS is_corrupt
FROM raw_rows
