WITH names AS (
    SELECT id, lower(trim(name, ' ')) AS name, lower(trim(city, ' ')) AS city,
           lower(trim(country, ' ')) AS country
    FROM newest_listings
    WHERE trim(name, ' ') <> ''
), compared AS (
    -- levenshtein() counts bytes, so each pair's non-ASCII characters become one byte each.
    SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b,
           coalesce(array_to_string(list_distinct(
               regexp_extract_all(a.name || b.name, '[^\x00-\x7f]')), ''), '') AS wide
    FROM names a JOIN names b USING (country, city)
    WHERE a.id < b.id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT id_a, id_b,
       CAST(levenshtein(translate(name_a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                        translate(name_b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS INTEGER)
                            AS distance
FROM compared
WHERE distance <= 2
