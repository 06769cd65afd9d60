WITH placed AS (
    SELECT process_date, id, min(country) AS country
    FROM silver_listings
    WHERE id IS NOT NULL
    GROUP BY ALL
), entries AS (
    SELECT next_date AS process_date, a.country, true AS opens, b.id IS NULL AS alone,
           b.id IS NOT NULL AND a.country IS DISTINCT FROM b.country AS moved
    FROM placed a JOIN snapshot_dates USING (process_date)
    LEFT JOIN placed b ON b.id = a.id AND b.process_date = next_date
    WHERE next_date IS NOT NULL
    UNION ALL
    SELECT a.process_date, a.country, false, b.id IS NULL,
           b.id IS NOT NULL AND a.country IS DISTINCT FROM b.country
    FROM placed a JOIN snapshot_dates USING (process_date)
    LEFT JOIN placed b ON b.id = a.id AND b.process_date = previous_date
    WHERE previous_date IS NOT NULL
)
SELECT process_date, country, count(*) FILTER (opens) AS opening,
       count(*) FILTER (alone AND NOT opens) AS added, count(*) FILTER (alone AND opens) AS removed,
       count(*) FILTER (moved AND NOT opens) AS moved_in,
       count(*) FILTER (moved AND opens) AS moved_out,
       count(*) FILTER (NOT opens) AS closing
FROM entries
GROUP BY ALL
