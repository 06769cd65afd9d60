SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS id_count
FROM (
    SELECT id, to_type, lag(to_type) OVER (PARTITION BY id ORDER BY process_date) AS from_type
    FROM (
        SELECT id, process_date, min(lower(trim(brewery_type, ' '))) AS to_type
        FROM silver_listings
        WHERE id IS NOT NULL AND trim(brewery_type, ' ') <> ''
        GROUP BY ALL
    )
)
WHERE from_type <> to_type
GROUP BY ALL
