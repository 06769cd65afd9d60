SELECT id, lag(process_date) OVER by_id AS gone_after, process_date AS back_on,
       CAST(snapshot_no - lag(snapshot_no) OVER by_id - 1 AS INTEGER) AS snapshots_missed
FROM chosen_rows JOIN snapshot_dates USING (process_date)
WINDOW by_id AS (PARTITION BY id ORDER BY process_date)
QUALIFY snapshots_missed > 0
