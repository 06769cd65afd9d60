-- One row per key of every record, with its value's JSON type and text.
SELECT feed_id, extract_date, column_name, type, text,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type <> 'NULL' THEN lower(type) END AS kind
FROM (
    SELECT feed_id, extract_date,
           unnest(json_keys(object)) AS column_name,
           unnest(json_type(object, '$.*')) AS type,
           unnest(json_extract_string(object, '$.*')) AS text
    FROM raw_objects
)
