WITH lives AS (
    SELECT id, name, city, country, process_date, next_date,
           process_date = min(process_date) OVER (PARTITION BY id) AS is_first,
           process_date = max(process_date) OVER (PARTITION BY id) AS is_last
    FROM chosen_rows JOIN snapshot_dates USING (process_date)
)
SELECT a.id AS old_id, b.id AS new_id, b.process_date AS relisted_on, name
FROM lives a JOIN lives b USING (name, city, country)
WHERE a.is_last AND b.is_first AND b.process_date = a.next_date
