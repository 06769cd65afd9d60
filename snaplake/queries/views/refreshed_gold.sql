-- Each refreshed day's counts: its own snapshot's, unless Silver already held a later one.
WITH days AS (
    SELECT DISTINCT process_date,
           greatest(process_date, (SELECT max(process_date) FROM silver_listings)) AS counted_date
    FROM refreshed_rows
), counted AS (
    SELECT days.process_date, brewery_type, country
    FROM days JOIN refreshed_rows USING (process_date)
    WHERE counted_date = days.process_date
    UNION ALL
    SELECT days.process_date, brewery_type, country
    FROM days JOIN silver_listings ON silver_listings.process_date = counted_date
    WHERE counted_date > days.process_date
)
SELECT process_date, brewery_type, country, count(*) AS count FROM counted GROUP BY ALL
