SELECT feed_id, extract_date, page,
       coalesce(nullif(base_url, ''), 'https://api.directory.example')
           || '/v1/breweries?page=' || page || '&per_page=50' AS url,
       CAST(least(50, total - 50 * (page - 1)) AS INTEGER) AS expected_records
FROM due LEFT JOIN feeds USING (feed_id)
