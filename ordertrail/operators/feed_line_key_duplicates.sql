-- Stored landing keys (file name, line number) held by more than one row.
SELECT source_file, source_line, count(*) AS n FROM order_feed
WHERE source_file IS NOT NULL AND source_line IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
