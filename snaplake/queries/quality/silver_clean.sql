WITH tidy AS (
    SELECT nullif(trim(regexp_replace(
               nfc_normalize(COLUMNS(* EXCLUDE (latitude, longitude, process_date))),
               '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '') AS "\0",
           latitude, longitude, process_date,
           abs(latitude) <= 90 AND abs(longitude) <= 180
               AND (latitude <> 0 OR longitude <> 0) AS valid
    FROM newest_rows
)
SELECT id, address_1, address_2, address_3, lower(brewery_type) AS brewery_type, city, country,
       CASE WHEN valid THEN latitude END AS latitude,
       CASE WHEN valid THEN longitude END AS longitude,
       name, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
       postal_code, state, state_province, street, website_url, process_date
FROM tidy
