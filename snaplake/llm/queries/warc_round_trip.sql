WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS owner
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN owner <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(owner, page_id) AS refers_to, NULL::VARCHAR AS error
FROM payloads
