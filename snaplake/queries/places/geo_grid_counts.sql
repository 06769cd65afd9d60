SELECT CAST(least(floor(latitude), 89) AS INTEGER) AS lat_cell,
       CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude) END AS INTEGER) AS lon_cell,
       count(*) AS id_count
FROM points
GROUP BY ALL
