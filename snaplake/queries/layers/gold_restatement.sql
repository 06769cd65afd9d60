WITH loaded AS (
    SELECT extract_date - 1 AS process_date, brewery_type, country, count(*) AS count
    FROM raw_rows JOIN complete_dates USING (extract_date)
    GROUP BY ALL
), states AS (
    SELECT false AS is_final, process_date, brewery_type, country, count FROM snapshot_counts
    UNION ALL
    SELECT true, process_date, brewery_type, country, count
    FROM snapshot_counts ANTI JOIN loaded USING (process_date)
    UNION ALL
    SELECT true, * FROM loaded
), days AS (
    SELECT is_final,
           unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE AS day
    FROM states
    GROUP BY is_final
), sources AS (
    SELECT is_final, day, max(process_date) AS process_date
    FROM days JOIN states USING (is_final)
    WHERE process_date <= day
    GROUP BY ALL
), figures AS (
    SELECT day, brewery_type, country,
           coalesce(max(count) FILTER (NOT is_final), 0) AS old_count,
           coalesce(max(count) FILTER (is_final), 0) AS new_count
    FROM sources JOIN states USING (is_final, process_date)
    GROUP BY ALL
)
SELECT day AS process_date, brewery_type, country, old_count, new_count,
       sources.process_date AS snapshot_date
FROM figures JOIN sources USING (day)
WHERE is_final AND old_count <> new_count
