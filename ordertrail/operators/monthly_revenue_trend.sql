-- Monthly trend of valid lines (return flag 0 or 1): distinct orders and customers,
-- revenue, mean line revenue, return rate, previous month, growth and 3-month mean.
-- Ratios are rounded half-up with integer arithmetic.
WITH v AS (
    SELECT date_trunc('month', order_date)::DATE AS month, order_id, customer_id, return_flag,
           CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue
    FROM order_lines
    WHERE return_flag IN (0, 1) AND order_date IS NOT NULL
), m AS (
    SELECT month,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           CAST(sum(revenue) AS BIGINT) AS total_revenue,
           count(revenue) AS priced,
           count(*) AS n_lines,
           count(*) FILTER (WHERE return_flag = 1) AS returned
    FROM v GROUP BY month
), w AS (
    SELECT *, lag(total_revenue) OVER (ORDER BY month) AS prev_month_revenue,
           sum(total_revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
           count(total_revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
    FROM m
)
SELECT month, total_orders, unique_customers, total_revenue,
       CASE WHEN priced = 0 THEN NULL
            ELSE sign(total_revenue) * ((2 * abs(total_revenue) * 100 + priced) // (2 * priced)) / 100.0 END AS avg_order_value,
       returned::DOUBLE / n_lines * 100 AS return_rate,
       prev_month_revenue,
       CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
            ELSE sign(total_revenue - prev_month_revenue) * sign(prev_month_revenue)
                 * ((2 * abs(total_revenue - prev_month_revenue) * 10000 + abs(prev_month_revenue)) // (2 * abs(prev_month_revenue))) / 100.0
       END AS mom_growth_pct,
       CASE WHEN c3 = 0 THEN NULL ELSE sign(s3) * ((2 * abs(s3) + c3) // (2 * c3)) / 1.0 END AS moving_avg_3m
FROM w
ORDER BY month DESC
