SELECT extract_date, field AS column_name,
       count(*) FILTER (type IS NULL) AS absent_count,
       count(*) FILTER (type = 'NULL') AS null_count,
       count(*) FILTER (type = 'VARCHAR') AS string_count,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
       count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_count,
       count(*) FILTER (type <> 'NULL' AND ((field = 'latitude' AND latitude IS NULL)
                                            OR (field = 'longitude' AND longitude IS NULL)))
                                                AS lost_count
FROM (
    SELECT *, json_type(object, '$.' || field) AS type
    FROM (SELECT *, unnest((SELECT list(field) FROM record_fields)) AS field FROM raw_records)
)
GROUP BY extract_date, field
