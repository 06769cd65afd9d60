SELECT feed_id, extract_date, pos, id, name, brewery_type, country
FROM raw_records
QUALIFY pos < 5 AND line_no = min(line_no) OVER (PARTITION BY feed_id, extract_date)
