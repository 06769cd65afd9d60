SELECT nullif(country, '') AS country, count(*) AS row_count, count(DISTINCT id) AS id_count,
       count(DISTINCT city) AS city_count
FROM newest_rows
GROUP BY nullif(country, '')
