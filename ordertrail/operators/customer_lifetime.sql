-- Per customer from valid lines: distinct orders, revenue, first and last date and days between.
WITH v AS (SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue FROM order_lines WHERE return_flag IN (0, 1) AND customer_id IS NOT NULL),
life AS (
    SELECT customer_id, count(DISTINCT order_id) AS purchase_count, CAST(sum(revenue) AS BIGINT) AS lifetime_value,
           min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
           CAST(max(order_date) - min(order_date) AS INTEGER) AS customer_lifetime_days
    FROM v GROUP BY customer_id
)
SELECT * FROM life
