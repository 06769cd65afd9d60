WITH checked AS (
    SELECT run_id, requested_at, process_date, row_count,
           CASE WHEN NOT coalesce(regexp_full_match(process_date, '\d{4}-\d{2}-\d{2}'), false)
                     OR process_date LIKE '0000%' OR TRY_CAST(process_date AS DATE) IS NULL
                     THEN 'bad_date'
                WHEN row_count IS NULL THEN 'no_input'
                WHEN extract_date NOT IN (SELECT extract_date FROM complete_dates)
                     THEN 'missing_columns'
                ELSE 'written' END AS outcome
    FROM run_requests
    LEFT JOIN (SELECT extract_date, count(*) AS row_count FROM raw_objects GROUP BY ALL)
        USING (extract_date)
)
SELECT run_id, outcome, CASE WHEN outcome = 'written' THEN row_count ELSE 0 END AS rows_written,
       outcome = 'written' AND row_number() OVER (
           PARTITION BY process_date, outcome ORDER BY requested_at DESC, run_id DESC
       ) = 1 AS is_live
FROM checked
