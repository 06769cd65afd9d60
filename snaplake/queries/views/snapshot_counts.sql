-- Every snapshot's rows by type and country.
SELECT process_date, brewery_type, country, count(*) AS count FROM silver_listings GROUP BY ALL
