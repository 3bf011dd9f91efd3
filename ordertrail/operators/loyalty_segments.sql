-- Customers per loyalty tier of distinct orders.
WITH per AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM order_lines
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT order_id) > 0
)
SELECT CASE WHEN total_orders = 1 THEN 'One-time' WHEN total_orders <= 3 THEN 'Occasional'
            WHEN total_orders <= 6 THEN 'Frequent' ELSE 'Loyal' END AS loyalty_segment, count(*) AS customers
FROM per GROUP BY 1
