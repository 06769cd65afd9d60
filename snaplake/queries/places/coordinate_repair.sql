WITH checked AS (
    SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
                       AND (latitude <> 0 OR longitude <> 0), false) AS valid
    FROM newest_listings
), middles AS (
    SELECT country, city,
           list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS middle_latitude,
           list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS middle_longitude
    FROM checked
    WHERE valid
    GROUP BY country, city
)
SELECT id,
       CASE WHEN valid THEN latitude ELSE middle_latitude END AS latitude,
       CASE WHEN valid THEN longitude ELSE middle_longitude END AS longitude,
       CASE WHEN valid THEN 'source' WHEN middle_latitude IS NOT NULL THEN 'city'
            ELSE 'none' END AS origin
FROM checked LEFT JOIN middles USING (country, city)
