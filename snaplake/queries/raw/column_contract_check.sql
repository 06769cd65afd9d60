WITH extracts AS (
    SELECT feed_id, extract_date, CAST(coalesce(sum(len(objects)), 0) AS BIGINT) AS record_count
    FROM parsed_lines
    GROUP BY ALL
), present AS (
    SELECT feed_id, extract_date, list(DISTINCT column_name) AS names FROM raw_values GROUP BY ALL
), compared AS (
    SELECT feed_id, extract_date, record_count,
           list_filter(required, lambda n: NOT list_contains(coalesce(names, []), n)) AS missing,
           list_filter(coalesce(names, []), lambda n: NOT list_contains(required, n)) AS extra
    FROM extracts LEFT JOIN present USING (feed_id, extract_date),
         (SELECT list(field) AS required FROM record_fields)
)
SELECT feed_id, extract_date, record_count, len(missing) = 0 AS passed,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns
FROM compared
