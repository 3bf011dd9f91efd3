-- Per category text: distinct orders and lines.
SELECT category, count(DISTINCT order_id) AS total_orders, count(*) AS total_item
FROM order_lines WHERE category IS NOT NULL GROUP BY category
