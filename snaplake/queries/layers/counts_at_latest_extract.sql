SELECT row_number() OVER (ORDER BY country DESC NULLS LAST, brewery_type NULLS LAST) AS position,
       brewery_type, country, count, process_date AS latest_date
FROM snapshot_counts
WHERE process_date = (
    SELECT max(extract_date) FROM parsed_lines
    WHERE NOT is_blank AND len(objects) IS DISTINCT FROM 0
)
