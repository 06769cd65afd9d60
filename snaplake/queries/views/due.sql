-- The pages that each extract's total calls for.
SELECT feed_id, extract_date, total, unnest(range(1, due_pages + 1)) AS page FROM totals
