SELECT 'bronze' AS layer, extract_date AS folder_date, count(*) AS row_count,
       CAST(sum(len(objects)) AS BIGINT) AS record_count
FROM first_attempts
WHERE landed
GROUP BY extract_date
UNION ALL
SELECT 'silver', process_date, count(*), count(*) FROM refreshed_silver GROUP BY process_date
UNION ALL
SELECT 'gold', process_date, count(*), CAST(sum(count) AS BIGINT)
FROM refreshed_gold
GROUP BY process_date
