-- All ordered pairs of points at most 2 km apart.
SELECT *
FROM (
    SELECT a.id, b.id AS other_id,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM points a
    JOIN points b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02 AND a.id <> b.id
)
WHERE distance_km <= 2
