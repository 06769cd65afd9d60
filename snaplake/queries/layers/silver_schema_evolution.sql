WITH extras AS (
    SELECT DISTINCT column_name
    FROM raw_values
    WHERE lower(column_name) NOT IN (SELECT field FROM record_fields)
), sizes AS (
    SELECT extract_date, count(*) AS row_count FROM raw_records GROUP BY ALL
), filled AS (
    SELECT extract_date, column_name, count(kind) AS filled FROM raw_values GROUP BY ALL
)
SELECT extract_date - 1 AS process_date, column_name, row_count, coalesce(filled, 0) AS filled_count
FROM (SELECT *, unnest((SELECT list(column_name) FROM extras)) AS column_name FROM sizes)
LEFT JOIN filled USING (extract_date, column_name)
