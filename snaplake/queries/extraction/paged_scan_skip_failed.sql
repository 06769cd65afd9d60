SELECT feed_id, extract_date, page, pos,
       object ->> 'id' AS id,
       object ->> 'address_1' AS address_1,
       object ->> 'address_2' AS address_2,
       object ->> 'address_3' AS address_3,
       object ->> 'brewery_type' AS brewery_type,
       object ->> 'city' AS city,
       object ->> 'country' AS country,
       TRY_CAST(regexp_extract(object ->> 'latitude',
                '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS latitude,
       TRY_CAST(regexp_extract(object ->> 'longitude',
                '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS longitude,
       object ->> 'name' AS name,
       object ->> 'phone' AS phone,
       object ->> 'postal_code' AS postal_code,
       object ->> 'state' AS state,
       object ->> 'state_province' AS state_province,
       object ->> 'street' AS street,
       object ->> 'website_url' AS website_url
FROM (
    SELECT feed_id, extract_date, page,
           CAST(generate_subscripts(objects, 1) - 1 AS INTEGER) AS pos, unnest(objects) AS object
    FROM first_attempts
)
