-- One row per snapshot, with its size and its neighbours.
SELECT process_date, count(*) AS row_count, count(DISTINCT id) AS id_count,
       row_number() OVER by_date AS snapshot_no,
       lag(process_date) OVER by_date AS previous_date,
       lead(process_date) OVER by_date AS next_date
FROM silver_listings
GROUP BY process_date
WINDOW by_date AS (ORDER BY process_date)
