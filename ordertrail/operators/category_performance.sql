-- Per category of valid lines: orders, customers, units, revenue, per-line and per-order value,
-- returns, discount, delivery and revenue rank. Ratios half-up with integer arithmetic.
WITH v AS (
    SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue
    FROM order_lines WHERE return_flag IN (0, 1) AND category IS NOT NULL
), g AS (
    SELECT category, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers,
           CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(revenue) AS BIGINT) AS total_revenue,
           count(revenue) AS priced, count(*) AS n_lines, count(*) FILTER (WHERE return_flag = 1) AS returned,
           CAST(coalesce(sum(discount), 0) * 100 AS HUGEINT) AS disc100,
           CAST(sum(delivery_time) * 100 AS HUGEINT) AS del100, count(delivery_time) AS timed
    FROM v GROUP BY category
)
SELECT category, order_count, unique_customers, units_sold, total_revenue,
       CASE WHEN priced = 0 THEN NULL ELSE sign(total_revenue) * ((2 * abs(total_revenue) * 100 + priced) // (2 * priced)) / 100.0 END AS avg_order_value,
       CASE WHEN order_count = 0 THEN NULL ELSE sign(total_revenue) * ((2 * abs(total_revenue) * 100 + order_count) // (2 * order_count)) / 100.0 END AS revenue_per_order,
       ((2 * returned * 10000 + n_lines) // (2 * n_lines)) / 100.0 AS return_rate_pct,
       sign(disc100) * ((2 * abs(disc100) * 100 + n_lines * 100) // (2 * n_lines * 100)) / 100.0 AS avg_discount_given,
       CASE WHEN timed = 0 THEN NULL ELSE sign(del100) * ((2 * abs(del100) * 10 + timed * 100) // (2 * timed * 100)) / 10.0 END AS avg_delivery_days,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CASE WHEN count(*) OVER () <= 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY total_revenue DESC NULLS LAST) - 1)::DOUBLE / (count(*) OVER () - 1) END AS revenue_percentile
FROM g
