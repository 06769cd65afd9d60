WITH earlier AS (
    SELECT chosen_rows.* REPLACE (next_date AS process_date)
    FROM chosen_rows JOIN snapshot_dates USING (process_date)
), compared AS (
    SELECT process_date, id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN a.address_1 IS DISTINCT FROM b.address_1 THEN 'address_1' END,
               CASE WHEN a.address_2 IS DISTINCT FROM b.address_2 THEN 'address_2' END,
               CASE WHEN a.address_3 IS DISTINCT FROM b.address_3 THEN 'address_3' END,
               CASE WHEN a.brewery_type IS DISTINCT FROM b.brewery_type THEN 'brewery_type' END,
               CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
               CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
               CASE WHEN a.latitude IS DISTINCT FROM b.latitude THEN 'latitude' END,
               CASE WHEN a.longitude IS DISTINCT FROM b.longitude THEN 'longitude' END,
               CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
               CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END,
               CASE WHEN a.postal_code IS DISTINCT FROM b.postal_code THEN 'postal_code' END,
               CASE WHEN a.state IS DISTINCT FROM b.state THEN 'state' END,
               CASE WHEN a.state_province IS DISTINCT FROM b.state_province
                    THEN 'state_province' END,
               CASE WHEN a.street IS DISTINCT FROM b.street THEN 'street' END,
               CASE WHEN a.website_url IS DISTINCT FROM b.website_url THEN 'website_url' END
           ) AS differing
    FROM earlier a FULL JOIN chosen_rows b USING (process_date, id)
)
SELECT process_date, id, previous_date, change,
       CASE WHEN change = 'changed' THEN differing END AS changed_fields
FROM compared JOIN snapshot_dates USING (process_date)
WHERE previous_date IS NOT NULL AND (change <> 'changed' OR differing <> '')
