-- Per customer with valid lines: distinct orders (an order's day is its earliest valid line),
-- first and last order day, the median of the day gaps between consecutive orders taken in day
-- order, and the mean gap (half-up, 2 places). Gaps are null for a single order.
WITH o AS (
    SELECT customer_id, order_id, min(order_date) AS order_day
    FROM order_lines
    WHERE return_flag IN (0, 1) AND customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_id
), g AS (
    SELECT customer_id, order_day,
           order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day, order_id) AS gap
    FROM o
), c AS (
    SELECT customer_id, count(*) AS order_count, min(order_day) AS first_order_date, max(order_day) AS last_order_date,
           quantile_cont(gap, 0.5) AS median_gap_days, sum(gap) AS total_gap
    FROM g GROUP BY customer_id
)
SELECT customer_id, order_count, first_order_date, last_order_date, CAST(median_gap_days AS DOUBLE) AS median_gap_days,
       CASE WHEN order_count < 2 THEN NULL
            ELSE ((total_gap * 100) // (order_count - 1)
                  + CASE WHEN 2 * ((total_gap * 100) % (order_count - 1)) >= order_count - 1 THEN 1 ELSE 0 END) / 100.0 END AS mean_gap_days
FROM c
