-- Valid-line performance per payment method, state and city (nulls are group values), ranked
-- by revenue within each payment method. Ratios half-up with integer arithmetic.
WITH v AS (
    SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue
    FROM order_lines WHERE return_flag IN (0, 1)
), g AS (
    SELECT payment_method, state, city, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers,
           CAST(sum(revenue) AS BIGINT) AS total_revenue, count(revenue) AS priced, count(*) AS n_lines,
           count(*) FILTER (WHERE return_flag = 1) AS returned,
           CAST(sum(delivery_time) * 100 AS HUGEINT) AS del100, count(delivery_time) AS timed
    FROM v GROUP BY payment_method, state, city
)
SELECT payment_method, state, city, order_count, unique_customers, total_revenue,
       CASE WHEN priced = 0 THEN NULL ELSE sign(total_revenue) * ((2 * abs(total_revenue) * 100 + priced) // (2 * priced)) / 100.0 END AS avg_order_value,
       ((2 * returned * 10000 + n_lines) // (2 * n_lines)) / 100.0 AS return_rate_pct,
       CASE WHEN timed = 0 THEN NULL ELSE sign(del100) * ((2 * abs(del100) * 10 + timed * 100) // (2 * timed * 100)) / 10.0 END AS avg_delivery_days,
       CAST(rank() OVER (PARTITION BY payment_method ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_by_payment
FROM g
