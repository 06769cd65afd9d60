SELECT id, attribute, value, extract_date - 1 AS process_date
FROM (
    SELECT id, extract_date, unnest(json_keys(object)) AS attribute,
           unnest(json_extract_string(object, '$.*')) AS value
    FROM raw_records
)
WHERE id IS NOT NULL AND value IS NOT NULL AND attribute NOT IN (SELECT field FROM record_fields)
QUALIFY row_number() OVER (PARTITION BY id, attribute ORDER BY extract_date DESC, value) = 1
