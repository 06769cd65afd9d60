WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, other_id FROM near_points WHERE distance_km <= 0.5
), reached(origin, id) AS (
    -- A district's least id has no lesser neighbour, so only such ids need to spread.
    SELECT id, id FROM links GROUP BY id HAVING id < min(other_id)
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id) WHERE origin < other_id
)
SELECT id, min(origin) AS district_id, count(*) OVER (PARTITION BY min(origin)) AS district_size
FROM reached
GROUP BY id
QUALIFY district_size >= 3
