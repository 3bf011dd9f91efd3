-- Unordered category pairs (binary text order) with the number of distinct orders holding both.
WITH oc AS (SELECT DISTINCT order_id, category FROM order_lines WHERE order_id IS NOT NULL AND category IS NOT NULL)
SELECT a.category AS cat1, b.category AS cat2, count(*) AS orders_count
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category COLLATE "binary" < b.category COLLATE "binary"
GROUP BY a.category, b.category
