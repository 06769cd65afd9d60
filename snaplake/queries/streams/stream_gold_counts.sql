SELECT *, process_date = max(process_date) OVER () AS is_latest FROM snapshot_counts
