-- Silver after the daily refresh.
SELECT * FROM refreshed_rows
UNION ALL
SELECT process_date, brewery_type, country
FROM silver_listings
WHERE process_date NOT IN (SELECT process_date FROM refreshed_rows)
