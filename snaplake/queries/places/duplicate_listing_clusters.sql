WITH RECURSIVE tidy AS (
    SELECT DISTINCT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           nullif(lower(trim(
               regexp_replace(COLUMNS(['street', 'city', 'country']), ' +', ' ', 'g'), ' '
           )), '') AS "\0"
    FROM silver_listings
    WHERE id IS NOT NULL
), keys AS (
    SELECT id, [digits] AS key FROM tidy
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
    UNION
    SELECT id, [street, city, country] FROM tidy WHERE (street || city || country) IS NOT NULL
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY key) AS hub FROM keys
), links AS MATERIALIZED (
    SELECT id, hub AS other_id FROM spokes
    UNION SELECT hub, id FROM spokes
    UNION SELECT id, id FROM tidy
), reached(origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other_id)
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id) WHERE origin < other_id
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
