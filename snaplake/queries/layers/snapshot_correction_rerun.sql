WITH rerun AS (
    SELECT extract_date - 1 AS process_date, count(*) AS new_rows, count(DISTINCT id) AS new_ids
    FROM raw_rows JOIN complete_dates USING (extract_date)
    WHERE extract_date = (SELECT max(extract_date) FROM bronze_lines)
    GROUP BY extract_date
)
SELECT process_date, new_rows IS NOT NULL AS replaced, coalesce(row_count, 0) AS rows_before,
       coalesce(new_rows, row_count) AS rows_after, coalesce(new_ids, id_count) AS ids_after
FROM snapshot_dates FULL JOIN rerun USING (process_date)
