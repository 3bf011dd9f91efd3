-- Exploration-script RFM of the cleaned lines: r and m from quantile edges (half-up 6 places,
-- equal values share a score), f from the rank by frequency cut into five equal-width bins.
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
per AS (
    SELECT customer_id, CAST((SELECT max(order_date) FROM cleaned) + 1 - max(order_date) AS INTEGER) AS recency,
           count(*) AS frequency, CAST(sum(revenue) AS BIGINT) AS monetary
    FROM cleaned GROUP BY customer_id
), rr AS (
    SELECT CAST(recency AS DECIMAL(38, 6)) AS v, row_number() OVER (ORDER BY recency) - 1 AS i, count(*) OVER () AS n FROM per
), mr AS (
    SELECT CAST(monetary AS DECIMAL(38, 6)) AS v, row_number() OVER (ORDER BY monetary) - 1 AS i, count(*) OVER () AS n FROM per
), re AS (SELECT round(min(v) FILTER (WHERE i = floor(0.2 * (n - 1))) + any_value(0.2 * (n - 1) - floor(0.2 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.2 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.2 * (n - 1)))), 6) AS e1, round(min(v) FILTER (WHERE i = floor(0.4 * (n - 1))) + any_value(0.4 * (n - 1) - floor(0.4 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.4 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.4 * (n - 1)))), 6) AS e2, round(min(v) FILTER (WHERE i = floor(0.6 * (n - 1))) + any_value(0.6 * (n - 1) - floor(0.6 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.6 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.6 * (n - 1)))), 6) AS e3, round(min(v) FILTER (WHERE i = floor(0.8 * (n - 1))) + any_value(0.8 * (n - 1) - floor(0.8 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.8 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.8 * (n - 1)))), 6) AS e4 FROM rr
), me AS (SELECT round(min(v) FILTER (WHERE i = floor(0.2 * (n - 1))) + any_value(0.2 * (n - 1) - floor(0.2 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.2 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.2 * (n - 1)))), 6) AS e1, round(min(v) FILTER (WHERE i = floor(0.4 * (n - 1))) + any_value(0.4 * (n - 1) - floor(0.4 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.4 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.4 * (n - 1)))), 6) AS e2, round(min(v) FILTER (WHERE i = floor(0.6 * (n - 1))) + any_value(0.6 * (n - 1) - floor(0.6 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.6 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.6 * (n - 1)))), 6) AS e3, round(min(v) FILTER (WHERE i = floor(0.8 * (n - 1))) + any_value(0.8 * (n - 1) - floor(0.8 * (n - 1))) * (min(v) FILTER (WHERE i = ceil(0.8 * (n - 1))) - min(v) FILTER (WHERE i = floor(0.8 * (n - 1)))), 6) AS e4 FROM mr
), fr AS (
    SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS rk, count(*) OVER () AS n FROM per
), scores AS (
    SELECT p.customer_id, p.recency, p.frequency, p.monetary,
           CAST(6 - (1 + (re.e1 < p.recency)::INT + (re.e2 < p.recency)::INT + (re.e3 < p.recency)::INT + (re.e4 < p.recency)::INT) AS INTEGER) AS r_score,
           CAST(CASE WHEN fr.n <= 1 THEN 1 ELSE greatest(1, ceil(5 * (fr.rk - 1) / (fr.n - 1))) END AS INTEGER) AS f_score,
           CAST(1 + (me.e1 < p.monetary)::INT + (me.e2 < p.monetary)::INT + (me.e3 < p.monetary)::INT + (me.e4 < p.monetary)::INT AS INTEGER) AS m_score
    FROM per p JOIN fr USING (customer_id) CROSS JOIN re CROSS JOIN me
), segs AS (
    SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champion'
                   WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
                   WHEN r_score >= 3 AND f_score <= 2 THEN 'Potential'
                   WHEN r_score >= 4 AND f_score <= 1 THEN 'New'
                   WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                   ELSE 'Lost' END AS segment
    FROM scores
)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score FROM scores
