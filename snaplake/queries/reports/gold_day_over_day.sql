WITH earlier AS (
    SELECT next_date AS process_date, brewery_type, country, count
    FROM snapshot_counts JOIN snapshot_dates USING (process_date)
), compared AS (
    SELECT coalesce(b.process_date, a.process_date) AS process_date,
           coalesce(b.brewery_type, a.brewery_type) AS brewery_type,
           coalesce(b.country, a.country) AS country,
           coalesce(b.count, 0) AS count, coalesce(a.count, 0) AS previous_count
    FROM earlier a FULL JOIN snapshot_counts b
      ON a.process_date = b.process_date
     AND a.brewery_type IS NOT DISTINCT FROM b.brewery_type
     AND a.country IS NOT DISTINCT FROM b.country
)
SELECT process_date, brewery_type, country, previous_date, count, previous_count,
       count - previous_count AS delta
FROM compared JOIN snapshot_dates USING (process_date)
WHERE previous_date IS NOT NULL
