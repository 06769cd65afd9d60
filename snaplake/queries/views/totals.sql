-- Each extract's total, by its first successful sizing request.
SELECT *, CAST(ceil(greatest(total, 0) / 50) AS BIGINT) AS due_pages
FROM (
    SELECT feed_id, extract_date, logged_at,
           CASE WHEN answered
                THEN coalesce(TRY_CAST(regexp_extract(body ->> 'total', '^-?\d+$') AS BIGINT), 0)
                ELSE 0 END AS total
    FROM (
        SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT'
                       ELSE false END AS answered
        FROM meta_responses
    )
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, extract_date ORDER BY answered DESC, attempt
    ) = 1
)
