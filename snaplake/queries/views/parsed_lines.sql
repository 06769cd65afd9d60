-- Raw lines with their objects, which are null unless the line is a page.
SELECT * EXCLUDE (elements),
       CASE WHEN len(list_filter(elements, lambda e: json_type(e) <> 'OBJECT')) = 0
            THEN elements END AS objects
FROM (
    SELECT *,
           regexp_full_match(line, '[ \t\r\n]*') AS is_blank,
           CASE WHEN NOT json_valid(line) THEN NULL
                WHEN json_type(line) = 'ARRAY' THEN json_extract(line, '$[*]') END AS elements
    FROM bronze_lines
)
