-- The twenty customers with the smallest sum of unit prices, dense-ranked from the top.
WITH per AS (
    SELECT customer_id, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue, count(DISTINCT order_id) AS frequency
    FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rev_rnk FROM per)
SELECT customer_id, revenue, frequency, rev_rnk FROM r WHERE revenue IS NOT NULL ORDER BY revenue ASC, customer_id LIMIT 20
