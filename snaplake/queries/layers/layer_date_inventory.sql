WITH known AS (
    SELECT process_date, 'silver' AS layer FROM silver_listings
    UNION ALL
    SELECT extract_date - 1, 'bronze' FROM bronze_lines
), days AS (
    SELECT unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
               AS process_date
    FROM known
)
SELECT process_date,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       count(*) FILTER (layer = 'bronze') AS bronze_line_count,
       CASE WHEN silver_rows > 0 THEN 'stored' WHEN bronze_line_count > 0 THEN 'pending'
            ELSE 'missing' END AS day_status
FROM days LEFT JOIN known USING (process_date)
GROUP BY process_date
