WITH kinds AS (
    SELECT feed_id, extract_date, column_name,
           coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
    FROM raw_values
    GROUP BY feed_id, extract_date, column_name
), steps AS (
    SELECT *, lag(extract_date) OVER (PARTITION BY feed_id ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT feed_id, extract_date FROM raw_records)
), compared AS (
    SELECT s.feed_id, s.extract_date, column_name, previous_date,
           max(kinds) FILTER (k.extract_date = previous_date) AS old_kinds,
           max(kinds) FILTER (k.extract_date = s.extract_date) AS new_kinds
    FROM steps s
    JOIN kinds k ON k.feed_id = s.feed_id AND k.extract_date IN (s.extract_date, previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY s.feed_id, s.extract_date, column_name, previous_date
)
SELECT feed_id, extract_date, column_name, previous_date,
       CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
       old_kinds, new_kinds
FROM compared
WHERE old_kinds IS NULL OR new_kinds IS NULL
   OR (old_kinds <> new_kinds AND old_kinds <> '' AND new_kinds <> '')
