-- Percent of customers with more than one distinct order, half-up 2 places.
WITH per AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM order_lines
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT order_id) > 0
)
SELECT CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (count(*) FILTER (WHERE total_orders > 1) * 100) IS NULL THEN NULL ELSE sign(count(*) FILTER (WHERE total_orders > 1) * 100) * sign(count(*)) * ((2 * abs(CAST(count(*) FILTER (WHERE total_orders > 1) * 100 AS HUGEINT)) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END AS repeat_purchase_rate FROM per
