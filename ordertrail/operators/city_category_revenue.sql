-- Per city and category of valid lines: lines, distinct orders, distinct customers and the sum of
-- truncated line revenue.
SELECT city, category, count(*) AS lines, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers,
       sum(CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT)) AS total_revenue
FROM order_lines WHERE return_flag IN (0, 1)
GROUP BY city, category
