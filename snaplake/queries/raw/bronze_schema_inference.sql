SELECT extract_date, column_name,
       CASE WHEN bool_and(type IN ('BIGINT', 'UBIGINT')) FILTER (text <> '') THEN 'bigint'
            WHEN bool_and(kind = 'number') FILTER (text <> '') THEN 'double'
            WHEN bool_and(kind = 'boolean') FILTER (text <> '') THEN 'boolean'
            WHEN bool_and(kind = 'array') FILTER (text <> '') THEN 'array'
            WHEN bool_and(kind = 'object') FILTER (text <> '') THEN 'struct'
            ELSE 'string' END AS data_type,
       count(*) AS records_with_key
FROM raw_values
GROUP BY extract_date, column_name
