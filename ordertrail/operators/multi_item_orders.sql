-- Orders held by more than one line.
SELECT order_id, count(*) AS line_count FROM order_lines
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
