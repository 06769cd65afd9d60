-- The records of all pages.
SELECT * FROM raw_rows WHERE object IS NOT NULL
