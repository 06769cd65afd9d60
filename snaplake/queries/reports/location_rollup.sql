SELECT 'city' AS location_level, country, state_province, city, brewery_type, count(*) AS count
FROM newest_rows GROUP BY country, state_province, city, brewery_type
UNION ALL
SELECT 'state', country, state_province, NULL, brewery_type, count(*)
FROM newest_rows GROUP BY country, state_province, brewery_type
UNION ALL
SELECT 'country', country, NULL, NULL, brewery_type, count(*)
FROM newest_rows GROUP BY country, brewery_type
UNION ALL
SELECT 'world', NULL, NULL, NULL, brewery_type, count(*) FROM newest_rows GROUP BY brewery_type
