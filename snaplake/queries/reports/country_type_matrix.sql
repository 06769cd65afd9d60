SELECT process_date, country,
       count(*) FILTER (kind = 'micro') AS micro, count(*) FILTER (kind = 'brewpub') AS brewpub,
       count(*) FILTER (kind = 'planning') AS planning, count(*) FILTER (kind = 'nano') AS nano,
       count(*) FILTER (kind = 'regional') AS regional, count(*) FILTER (kind = 'closed') AS closed,
       count(*) FILTER (
           kind NOT IN ('micro', 'brewpub', 'planning', 'nano', 'regional', 'closed', '')
       ) AS other_type,
       count(*) FILTER (kind = '') AS no_type, count(*) AS total
FROM (SELECT *, coalesce(lower(trim(brewery_type, ' ')), '') AS kind FROM silver_listings)
GROUP BY process_date, country
