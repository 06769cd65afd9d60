SELECT extract_date,
       CASE WHEN feed_id % 2 <> 0 AND extract_date = (SELECT max(extract_date) FROM bronze_lines)
            THEN 'plain' ELSE 'gzip' END AS compression,
       count(*) AS line_count,
       sum(strlen(line))::BIGINT AS text_bytes,
       coalesce(sum(len(objects)), 0)::BIGINT AS record_count,
       list_unique(flatten(list(list_transform(objects, lambda o: o ->> 'id'))))::BIGINT AS id_count
FROM parsed_lines
GROUP BY ALL
