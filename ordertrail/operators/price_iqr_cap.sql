-- Prices above the upper fence Q3 + 1.5 (Q3 - Q1) of all known prices become the fence.
WITH q_rank AS (
    SELECT CAST(price AS DECIMAL(38, 6)) AS v, row_number() OVER (ORDER BY price) - 1 AS i, count(*) OVER () AS n
    FROM order_lines WHERE price IS NOT NULL
), q AS (
    SELECT min(v) FILTER (WHERE i = floor(0.25 * (n - 1))) AS q1_lo, min(v) FILTER (WHERE i = ceil(0.25 * (n - 1))) AS q1_hi,
           any_value(0.25 * (n - 1) - floor(0.25 * (n - 1))) AS q1_f,
           min(v) FILTER (WHERE i = floor(0.75 * (n - 1))) AS q3_lo, min(v) FILTER (WHERE i = ceil(0.75 * (n - 1))) AS q3_hi,
           any_value(0.75 * (n - 1) - floor(0.75 * (n - 1))) AS q3_f
    FROM q_rank
), fence AS (
    SELECT round(q3 + 1.5 * (q3 - q1), 6) AS f
    FROM (SELECT q1_lo + q1_f * (q1_hi - q1_lo) AS q1, q3_lo + q3_f * (q3_hi - q3_lo) AS q3 FROM q)
)
SELECT order_id, customer_id, order_date, product_id, category,
       CAST(CASE WHEN price > (SELECT f FROM fence) THEN (SELECT f FROM fence) ELSE price END AS DECIMAL(18, 6)) AS price,
       quantity, discount, payment_method, city, state, delivery_time, return_flag
FROM order_lines
