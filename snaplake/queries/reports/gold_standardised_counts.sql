SELECT brewery_type, country, count(*) AS id_count,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY country) AS DOUBLE)
           AS country_share
FROM (
    SELECT nullif(lower(trim(regexp_replace(
               COLUMNS(['brewery_type', 'country']), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')), '')
                   AS "\0"
    FROM newest_listings
)
GROUP BY brewery_type, country
