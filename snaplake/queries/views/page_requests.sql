-- Distinct page requests with their objects, which are null if the request failed.
SELECT * EXCLUDE (elements),
       CASE WHEN len(list_filter(elements, lambda e: json_type(e) <> 'OBJECT')) = 0
            THEN elements END AS objects
FROM (
    SELECT *,
           CASE WHEN status IS DISTINCT FROM 200 OR NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM (SELECT DISTINCT * FROM page_responses)
)
