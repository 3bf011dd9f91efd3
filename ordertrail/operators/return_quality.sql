-- Per category over all lines (null category is a group): returns, revenue kept and lost,
-- delivery and a quality rating from the unrounded returned share. Half-up, integer arithmetic.
WITH v AS (
    SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue
    FROM order_lines
), g AS (
    SELECT category, count(DISTINCT product_id) AS product_count, count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE return_flag = 1) AS return_count, count(*) AS n_lines,
           CAST(sum(CASE WHEN return_flag = 0 THEN revenue ELSE 0 END) AS BIGINT) AS net_revenue_kept,
           CAST(sum(CASE WHEN return_flag = 1 THEN revenue ELSE 0 END) AS BIGINT) AS lost_revenue_to_returns,
           CAST(sum(revenue) AS HUGEINT) AS total_rev,
           CAST(sum(delivery_time) * 100 AS HUGEINT) AS del100, count(delivery_time) AS timed
    FROM v GROUP BY category
)
SELECT category, product_count, total_orders, return_count,
       ((2 * return_count * 10000 + n_lines) // (2 * n_lines)) / 100.0 AS return_rate_pct,
       net_revenue_kept, lost_revenue_to_returns,
       CASE WHEN total_rev IS NULL OR total_rev = 0 OR lost_revenue_to_returns IS NULL THEN NULL
            ELSE sign(lost_revenue_to_returns) * sign(total_rev)
                 * ((2 * abs(CAST(lost_revenue_to_returns AS HUGEINT)) * 10000 + abs(total_rev)) // (2 * abs(total_rev))) / 100.0 END AS pct_revenue_lost,
       CASE WHEN timed = 0 THEN NULL ELSE sign(del100) * ((2 * abs(del100) * 10 + timed * 100) // (2 * timed * 100)) / 10.0 END AS avg_delivery_days,
       CASE WHEN return_count * 100 < n_lines * 5 THEN 'Excellent'
            WHEN return_count * 100 < n_lines * 10 THEN 'Good'
            WHEN return_count * 100 < n_lines * 15 THEN 'Fair' ELSE 'Poor' END AS quality_rating
FROM g
