WITH p AS (
  SELECT c.product_id, product_name, c.category, count(*) AS n, count(*) FILTER (return_flag = 1) AS r,
    coalesce(sum(trunc(price * quantity * (100 - discount) / 100)) FILTER (return_flag = 1), 0)::BIGINT AS lost
  FROM order_lines l JOIN product_catalog c ON c.product_id = l.product_id GROUP BY ALL
),
c AS (SELECT *, sum(n) OVER w AS cn, sum(r) OVER w AS cr FROM p WINDOW w AS (PARTITION BY category))
SELECT product_id, product_name, category, n AS lines, r AS return_count, ((20000 * r + n) // (2 * n)) / 100 AS return_rate_pct,
  ((20000 * cr + cn) // (2 * cn)) / 100 AS category_return_rate_pct, lost AS lost_revenue_to_returns
FROM c WHERE n >= 30 AND r > 0 AND 2 * r * cn >= 3 * cr * n
