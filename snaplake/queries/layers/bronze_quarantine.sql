SELECT feed_id, extract_date, line_no,
       CASE WHEN is_blank THEN 'blank'
            WHEN NOT json_valid(line) THEN 'invalid_json'
            WHEN objects IS NULL THEN 'not_a_page'
            WHEN len(objects) = 0 THEN 'empty_page'
            WHEN line_no > min(line_no) OVER (PARTITION BY feed_id, extract_date, line)
                 THEN 'repeated_page' END AS reason,
       CAST(length(line) AS INTEGER) AS line_length
FROM parsed_lines
QUALIFY reason IS NOT NULL
