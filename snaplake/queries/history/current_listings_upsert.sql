SELECT * EXCLUDE (process_date),
       min(process_date) OVER (PARTITION BY id) AS first_seen, process_date AS last_seen,
       process_date = (SELECT max(process_date) FROM silver_listings) AS is_active
FROM chosen_rows
QUALIFY process_date = max(process_date) OVER (PARTITION BY id)
