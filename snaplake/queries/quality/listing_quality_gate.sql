SELECT process_date, id, name,
       concat_ws(',',
           CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'no_id' END,
           CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'no_name' END,
           CASE WHEN coalesce(trim(brewery_type, ' '), '') = '' THEN 'no_type' END,
           CASE WHEN coalesce(trim(country, ' '), '') = '' THEN 'no_country' END,
           CASE WHEN latitude IS NULL AND longitude IS NULL THEN NULL
                WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
                     AND (latitude <> 0 OR longitude <> 0) THEN NULL
                ELSE 'bad_coordinates' END,
           CASE WHEN count(id) OVER (PARTITION BY process_date, id) > 1 THEN 'repeated_id' END
       ) AS violations
FROM silver_listings
QUALIFY violations <> ''
