-- One row per object of a page, and one with a null object per corrupt line.
SELECT feed_id, extract_date, line_no,
       CAST(generate_subscripts(objects, 1) - 1 AS INTEGER) AS pos, unnest(objects) AS object
FROM parsed_lines
UNION ALL
SELECT feed_id, extract_date, line_no, NULL, NULL
FROM parsed_lines
WHERE objects IS NULL AND NOT is_blank
