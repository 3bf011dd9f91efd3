-- (order, product) pairs on more than two lines.
SELECT order_id, product_id, count(*) AS line_count FROM order_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) > 2
