-- Missing prices replaced by the exact median of the known prices (price as decimal(18,6)).
WITH med_rank AS (
    SELECT CAST(price AS DECIMAL(38, 6)) AS v, row_number() OVER (ORDER BY price) - 1 AS i, count(*) OVER () AS n
    FROM order_lines WHERE price IS NOT NULL
), med AS (
    SELECT (min(v) FILTER (WHERE i = (n - 1) // 2) + min(v) FILTER (WHERE i = n // 2)) * 0.5 AS m FROM med_rank
)
SELECT order_id, customer_id, order_date, product_id, category,
       CAST(COALESCE(CAST(price AS DECIMAL(18, 6)), (SELECT m FROM med)) AS DECIMAL(18, 6)) AS price,
       quantity, discount, payment_method, city, state, delivery_time, return_flag
FROM order_lines
