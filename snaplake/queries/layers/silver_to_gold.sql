SELECT brewery_type, country, count(*) AS count, DATE '2025-07-07' AS process_date
FROM newest_rows
GROUP BY brewery_type, country
