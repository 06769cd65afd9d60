SELECT country,
       CAST(row_number() OVER (
           PARTITION BY country ORDER BY count(DISTINCT id) DESC, city
       ) AS INTEGER) AS position,
       city, count(DISTINCT id) AS id_count
FROM newest_rows
WHERE id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
GROUP BY country, city
QUALIFY position <= 3
