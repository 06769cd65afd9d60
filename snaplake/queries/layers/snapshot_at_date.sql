SELECT id, name, brewery_type, city, country, process_date
FROM silver_listings
WHERE process_date = DATE '2025-07-01'
