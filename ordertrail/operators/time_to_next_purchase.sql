WITH d AS (
  SELECT DISTINCT customer_id, order_date FROM order_lines
  WHERE return_flag IN (0, 1) AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
p AS (
  SELECT row_number() OVER w AS k, lead(order_date) OVER w AS next, order_date, (SELECT max(order_date) FROM d) AS last
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
f AS (SELECT k, coalesce(next, last) - order_date AS days, next IS NOT NULL AS again FROM p),
c AS (SELECT k, days, count(*) FILTER (again) AS r, sum(count(*)) OVER (PARTITION BY k ORDER BY days DESC) AS a FROM f GROUP BY 1, 2)
SELECT k::INT AS purchase_number, days::INT AS days, a::BIGINT AS at_risk, r AS returned,
  1 - product(1 - r / a) OVER (PARTITION BY k ORDER BY days) AS returned_share
FROM c WHERE r > 0
