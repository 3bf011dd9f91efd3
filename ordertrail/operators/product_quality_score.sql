WITH p AS (
  SELECT c.product_id, product_name, c.category, count(*) AS n, count(*) FILTER (return_flag = 1) AS r
  FROM order_lines l JOIN product_catalog c ON c.product_id = l.product_id GROUP BY ALL
),
m AS (SELECT *, r / n AS p, sum(r) OVER w / sum(n) OVER w AS m FROM p WINDOW w AS (PARTITION BY category)),
c AS (
  SELECT category, any_value(m) * (1 - any_value(m)) AS s, sum(n) - sum(n * n) / sum(n) AS d,
    sum(n * (p - m) ** 2) - (count(*) - 1) * any_value(m) * (1 - any_value(m)) AS x
  FROM m GROUP BY 1
),
e AS (
  SELECT m.*, CASE WHEN d > 0 AND x > 0 THEN m + (p - m) * (x / d) / (x / d + s / n) ELSE m END AS e FROM m JOIN c USING (category)
)
SELECT product_id, product_name, category, n AS lines, r AS return_count, e AS expected_return_rate,
  CASE WHEN e < 0.05 THEN 'Excellent' WHEN e < 0.10 THEN 'Good' WHEN e < 0.15 THEN 'Fair' ELSE 'Poor' END AS quality_rating
FROM e
