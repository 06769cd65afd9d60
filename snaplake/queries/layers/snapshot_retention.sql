SELECT process_date, action, row_count AS rows_before,
       CASE WHEN action = 'drop' THEN 0 ELSE row_count END AS rows_after
FROM (
    SELECT *,
           CASE WHEN process_date >= max(process_date) OVER () - 6 THEN 'keep_recent'
                WHEN process_date = max(process_date)
                    OVER (PARTITION BY date_trunc('week', process_date))
                     THEN 'keep_weekly'
                ELSE 'drop' END AS action
    FROM snapshot_dates
)
