WITH stops AS (
    SELECT feed_id, extract_date, arg_min(state, page) AS state
    FROM first_attempts
    WHERE state <> 'good'
    GROUP BY ALL
), delivered AS (
    SELECT feed_id, extract_date, count(*) AS records, count(DISTINCT object ->> 'id') AS ids
    FROM (SELECT feed_id, extract_date, unnest(objects) AS object FROM first_attempts WHERE landed)
    GROUP BY ALL
)
SELECT feed_id, extract_date, total,
       CASE WHEN total <= 0 THEN 'no_total' ELSE coalesce(state, 'none') END AS stop_reason,
       coalesce(records, 0) AS record_count, coalesce(ids, 0) AS id_count,
       total - coalesce(ids, 0) AS shortfall
FROM totals
LEFT JOIN stops USING (feed_id, extract_date)
LEFT JOIN delivered USING (feed_id, extract_date)
