WITH sides AS (
    SELECT extract_date,
           (SELECT count(*) FROM raw_rows r WHERE r.extract_date = d.extract_date) AS bronze_rows,
           (SELECT count(*) FROM silver_listings WHERE process_date = d.extract_date - 1)
               AS silver_rows,
           (SELECT count(DISTINCT id) FROM raw_rows r WHERE r.extract_date = d.extract_date)
               AS bronze_ids,
           (SELECT count(DISTINCT id) FROM silver_listings WHERE process_date = d.extract_date - 1)
               AS silver_ids,
           (SELECT count(DISTINCT id) FROM raw_rows r JOIN silver_listings USING (id)
            WHERE r.extract_date = d.extract_date AND process_date = d.extract_date - 1)
                AS ids_in_both
    FROM (SELECT DISTINCT extract_date FROM bronze_lines) d
)
SELECT extract_date, bronze_rows, silver_rows, ids_in_both,
       bronze_ids - ids_in_both AS ids_only_bronze, silver_ids - ids_in_both AS ids_only_silver,
       bronze_rows = silver_rows AND bronze_ids = ids_in_both
           AND silver_ids = ids_in_both AS in_sync
FROM sides
