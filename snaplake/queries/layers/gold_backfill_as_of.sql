WITH days AS (
    SELECT unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM silver_listings
), sources AS (
    SELECT day, max(process_date) AS snapshot_date
    FROM days JOIN snapshot_dates ON process_date <= day
    GROUP BY day
)
SELECT day AS process_date, brewery_type, country, count, snapshot_date
FROM sources JOIN snapshot_counts ON snapshot_counts.process_date = snapshot_date
