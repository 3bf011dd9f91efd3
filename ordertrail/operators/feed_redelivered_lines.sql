-- Landed lines (file without one trailing '.resend', line number) that occur more than once.
SELECT regexp_replace(source_file, '\.resend$', '') AS base_file, source_line, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM order_feed GROUP BY 1, 2 HAVING count(*) > 1
