SELECT process_date, chosen_rows.* EXCLUDE (process_date), copies, versions
FROM chosen_rows
JOIN (
    SELECT process_date, id, count(*) AS copies, count(DISTINCT listing) AS versions
    FROM silver_listings listing
    GROUP BY process_date, id
) USING (process_date, id)
