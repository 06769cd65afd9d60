WITH extracts AS (
    SELECT DISTINCT extract_date - 1 AS process_date FROM bronze_lines
), loadable AS (
    SELECT extract_date - 1 AS process_date, count(*) AS new_rows, count(DISTINCT id) AS new_ids
    FROM raw_rows JOIN complete_dates USING (extract_date)
    GROUP BY extract_date
)
SELECT process_date,
       CASE WHEN row_count > 0 THEN 'kept' WHEN new_rows > 0 THEN 'added'
            ELSE 'rejected' END AS action,
       coalesce(row_count, new_rows, 0) AS row_count, coalesce(id_count, new_ids, 0) AS id_count
FROM snapshot_dates FULL JOIN extracts USING (process_date) LEFT JOIN loadable USING (process_date)
