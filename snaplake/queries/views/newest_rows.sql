-- Every row of the newest snapshot.
SELECT * FROM silver_listings WHERE process_date = (SELECT max(process_date) FROM silver_listings)
