WITH checked AS (
    SELECT process_date, row_count,
           max(row_count) OVER (ORDER BY process_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
               AS baseline,
           coalesce(10 * row_count >= 9 * baseline, true) AS passed
    FROM snapshot_dates
), sourced AS (
    SELECT *, max(process_date) FILTER (passed) OVER (ORDER BY process_date) AS source_date
    FROM checked
)
SELECT sourced.*, count(*) AS gold_rows
FROM sourced JOIN snapshot_counts ON snapshot_counts.process_date = source_date
GROUP BY ALL
