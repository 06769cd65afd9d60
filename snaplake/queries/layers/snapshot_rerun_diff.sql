WITH versions AS (
    SELECT *, true AS is_old FROM silver_listings
    UNION ALL BY NAME
    SELECT * EXCLUDE (feed_id, extract_date, line_no, pos, object),
           extract_date - 1 AS process_date, false AS is_old
    FROM raw_rows JOIN complete_dates USING (extract_date)
), copies AS (
    SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
    FROM versions
    GROUP BY ALL
)
SELECT process_date, sum(least(old, new))::BIGINT AS rows_kept,
       sum(old - least(old, new))::BIGINT AS rows_removed,
       sum(new - least(old, new))::BIGINT AS rows_added
FROM copies
GROUP BY process_date
HAVING sum(old) > 0 AND sum(new) > 0
