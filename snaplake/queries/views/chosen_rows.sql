-- The least row of each snapshot and non-null id.
SELECT *
FROM silver_listings
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY process_date, id
    ORDER BY address_1, address_2, address_3, brewery_type, city, country, latitude, longitude,
             name, phone, postal_code, state, state_province, street, website_url
) = 1
