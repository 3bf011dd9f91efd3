-- Customers with exactly one distinct order against those with more.
WITH per AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM order_lines
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT order_id) > 0
)
SELECT CASE WHEN total_orders = 1 THEN 'one_time' ELSE 'repeat' END AS customer_type, count(*) AS customers FROM per GROUP BY 1
