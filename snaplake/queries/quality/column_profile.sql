WITH cells AS (
    FROM (
        SELECT * REPLACE (CAST(latitude + 0 AS VARCHAR) AS latitude,
                          CAST(longitude + 0 AS VARCHAR) AS longitude)
        FROM silver_listings
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (process_date))))
)
SELECT process_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       CAST(max(length(value)) FILTER (column_name NOT IN ('latitude', 'longitude')) AS INTEGER)
           AS max_length
FROM cells
GROUP BY process_date, column_name
