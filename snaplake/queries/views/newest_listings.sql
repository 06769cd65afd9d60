-- One row per id of the newest snapshot.
SELECT * FROM chosen_rows WHERE process_date = (SELECT max(process_date) FROM silver_listings)
