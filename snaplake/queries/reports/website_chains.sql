SELECT host, count(DISTINCT id) AS id_count, count(DISTINCT country) AS country_count
FROM (
    SELECT id, country,
           regexp_replace(regexp_replace(regexp_replace(
               lower(trim(website_url, ' ')), '^https?://', ''), '(?s)[/?#:].*', ''), '^www\.', '')
                   AS host
    FROM newest_rows
    WHERE id IS NOT NULL
)
WHERE contains(host, '.') AND NOT contains(host, ' ')
GROUP BY host
HAVING count(DISTINCT id) >= 2
