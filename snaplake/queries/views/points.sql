-- The least valid position of each id in the newest snapshot.
SELECT id, latitude, longitude
FROM newest_rows
WHERE id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND (latitude <> 0 OR longitude <> 0)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1
