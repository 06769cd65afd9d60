SELECT id, min(extract_date) OVER by_id AS first_extract, extract_date AS last_extract,
       count(DISTINCT extract_date) OVER by_id AS extract_count, name, brewery_type, country
FROM raw_records
WHERE id IS NOT NULL
WINDOW by_id AS (PARTITION BY id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY extract_date DESC, feed_id DESC, line_no DESC, pos DESC
) = 1
