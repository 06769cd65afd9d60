SELECT CAST(row_number() OVER (
           ORDER BY process_date DESC, id, address_1, address_2, address_3, brewery_type, city,
                    country, latitude, longitude, name, phone, postal_code, state, state_province,
                    street, website_url
       ) AS INTEGER) AS position, *
FROM silver_listings
QUALIFY position <= 20
