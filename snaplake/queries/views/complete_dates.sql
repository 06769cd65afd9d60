-- The extract dates on which every required field is a key of some record.
SELECT extract_date
FROM raw_values JOIN record_fields ON field = column_name
GROUP BY extract_date
HAVING count(DISTINCT field) = 16
