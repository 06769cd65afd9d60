SELECT process_date, (row_count + 999999) // 1000000 AS file_count, row_count, id_count
FROM snapshot_dates
