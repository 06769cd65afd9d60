SELECT extract_date - 1 AS process_date, * EXCLUDE (extract_date, object) FROM raw_records
