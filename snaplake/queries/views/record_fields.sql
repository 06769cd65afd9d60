-- The names of the required record fields.
SELECT unnest([
    'id', 'address_1', 'address_2', 'address_3', 'brewery_type', 'city', 'country', 'latitude',
    'longitude', 'name', 'phone', 'postal_code', 'state', 'state_province', 'street', 'website_url'
]) AS field
