-- Count, mean, sample standard deviation, min, quartiles and max of each numeric column
-- of the cleaned lines, all half-even to 2 places; the mean is rounded with integer arithmetic.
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
long AS (
    SELECT 'price' AS column_name, CAST(price AS DECIMAL(38, 6)) AS v FROM cleaned
    UNION ALL SELECT 'quantity', CAST(quantity AS DECIMAL(38, 6)) FROM cleaned
    UNION ALL SELECT 'discount', CAST(discount AS DECIMAL(38, 6)) FROM cleaned
    UNION ALL SELECT 'delivery_time', CAST(delivery_time AS DECIMAL(38, 6)) FROM cleaned
    UNION ALL SELECT 'revenue', CAST(revenue AS DECIMAL(38, 6)) FROM cleaned
), ranked AS (
    SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS i,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM long
), qs AS (
    SELECT column_name,
           min(v) FILTER (WHERE i = floor(0.25 * (n - 1))) + any_value(0.25 * (n - 1) - floor(0.25 * (n - 1)))
               * (min(v) FILTER (WHERE i = ceil(0.25 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.25 * (n - 1)))) AS q25,
           min(v) FILTER (WHERE i = floor(0.5 * (n - 1))) + any_value(0.5 * (n - 1) - floor(0.5 * (n - 1)))
               * (min(v) FILTER (WHERE i = ceil(0.5 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.5 * (n - 1)))) AS q50,
           min(v) FILTER (WHERE i = floor(0.75 * (n - 1))) + any_value(0.75 * (n - 1) - floor(0.75 * (n - 1)))
               * (min(v) FILTER (WHERE i = ceil(0.75 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.75 * (n - 1)))) AS q75
    FROM ranked GROUP BY column_name
), st AS (
    SELECT column_name, count(v) AS cnt, CAST(sum(v) * 1000000 AS HUGEINT) AS s6, stddev_samp(CAST(v AS DOUBLE)) AS sd,
           min(v) AS lo, max(v) AS hi
    FROM long GROUP BY column_name
), mean AS (
    SELECT column_name, s6 // (cnt * 10000) AS q, abs(s6) - (abs(s6) // (cnt * 10000)) * (cnt * 10000) AS r, cnt * 10000 AS d, s6
    FROM st
)
SELECT st.column_name, st.cnt AS count,
       sign(st.s6) * ((abs(st.s6) // mean.d) + CASE WHEN 2 * mean.r > mean.d THEN 1
                                                  WHEN 2 * mean.r = mean.d AND (abs(st.s6) // mean.d) % 2 = 1 THEN 1 ELSE 0 END) / 100.0 AS mean,
       round_even(st.sd, 2) AS std, round_even(st.lo, 2)::DOUBLE AS min, round_even(qs.q25, 2)::DOUBLE AS q25,
       round_even(qs.q50, 2)::DOUBLE AS q50, round_even(qs.q75, 2)::DOUBLE AS q75, round_even(st.hi, 2)::DOUBLE AS max
FROM st JOIN mean USING (column_name) JOIN qs USING (column_name)
