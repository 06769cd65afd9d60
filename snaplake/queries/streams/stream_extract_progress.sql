SELECT feed_id, extract_date, due_pages, count(arrival) AS arrived_pages,
       CASE WHEN count(arrival) = due_pages THEN greatest(max(arrival), logged_at) END
           AS completed_at
FROM totals JOIN best_answers USING (feed_id, extract_date)
GROUP BY feed_id, extract_date, due_pages, logged_at
