-- Distinct values of each text dimension of the cleaned lines, compared exactly.
-- Cleaned lines: median-filled price, complete rows, distinct rows, price capped at the
-- upper IQR fence (exact quartiles by position), revenue truncated from the capped price.
WITH med_rank AS (
    SELECT CAST(price AS DECIMAL(38, 6)) AS v, row_number() OVER (ORDER BY price) - 1 AS i, count(*) OVER () AS n
    FROM order_lines WHERE price IS NOT NULL
), med AS (
    SELECT (min(v) FILTER (WHERE i = (n - 1) // 2) + min(v) FILTER (WHERE i = n // 2)) * 0.5 AS m FROM med_rank
), complete AS (
    SELECT DISTINCT order_id, customer_id, order_date, product_id, category,
           CAST(COALESCE(CAST(price AS DECIMAL(18, 6)), (SELECT m FROM med)) AS DECIMAL(18, 6)) AS price,
           quantity, discount, payment_method, city, state, delivery_time, return_flag
    FROM order_lines
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
      AND category IS NOT NULL AND COALESCE(CAST(price AS DECIMAL(18, 6)), (SELECT m FROM med)) IS NOT NULL
      AND quantity IS NOT NULL AND discount IS NOT NULL AND payment_method IS NOT NULL AND city IS NOT NULL
      AND state IS NOT NULL AND delivery_time IS NOT NULL AND return_flag IS NOT NULL
), q_rank AS (
    SELECT price AS v, row_number() OVER (ORDER BY price) - 1 AS i, count(*) OVER () AS n FROM complete
), q AS (
    SELECT min(v) FILTER (WHERE i = floor(0.25 * (n - 1))) AS q1_lo, min(v) FILTER (WHERE i = ceil(0.25 * (n - 1))) AS q1_hi,
           any_value(0.25 * (n - 1) - floor(0.25 * (n - 1))) AS q1_f,
           min(v) FILTER (WHERE i = floor(0.75 * (n - 1))) AS q3_lo, min(v) FILTER (WHERE i = ceil(0.75 * (n - 1))) AS q3_hi,
           any_value(0.75 * (n - 1) - floor(0.75 * (n - 1))) AS q3_f
    FROM q_rank
), fence AS (
    SELECT round(q3 + 1.5 * (q3 - q1), 6) AS f
    FROM (SELECT q1_lo + q1_f * (q1_hi - q1_lo) AS q1, q3_lo + q3_f * (q3_hi - q3_lo) AS q3 FROM q)
), cleaned AS (
    SELECT order_id, customer_id, order_date, product_id, category,
           CAST(CASE WHEN price > (SELECT f FROM fence) THEN (SELECT f FROM fence) ELSE price END AS DECIMAL(18, 6)) AS price,
           quantity, discount, payment_method, city, state, delivery_time, return_flag,
           CAST(trunc(CAST(CASE WHEN price > (SELECT f FROM fence) THEN (SELECT f FROM fence) ELSE price END AS DECIMAL(38, 6))
                      * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue
    FROM complete
),
c AS (SELECT count(DISTINCT category) AS a, count(DISTINCT city) AS b, count(DISTINCT state) AS s, count(DISTINCT payment_method) AS p FROM cleaned)
SELECT 'category' AS column_name, a AS distinct_values FROM c
UNION ALL SELECT 'city', b FROM c
UNION ALL SELECT 'state', s FROM c
UNION ALL SELECT 'payment_method', p FROM c
