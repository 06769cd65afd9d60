SELECT id, count(other_id) AS neighbour_count,
       first(other_id ORDER BY distance_km, other_id) AS nearest_id, min(distance_km) AS distance_km
FROM points LEFT JOIN near_points USING (id)
GROUP BY id
