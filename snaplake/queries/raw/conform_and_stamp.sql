SELECT * EXCLUDE (extract_date, object), extract_date - 1 AS extract_date,
       concat_ws(',',
           CASE WHEN latitude IS NULL AND (object ->> 'latitude') IS NOT NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL AND (object ->> 'longitude') IS NOT NULL THEN 'longitude' END
       ) AS bad_fields
FROM raw_records
WHERE extract_date = (SELECT max(extract_date) FROM bronze_lines)
