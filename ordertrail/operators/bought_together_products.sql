WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
o AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT a.product_id, c.product_id AS companion_id, count(*) AS k
  FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id <> c.product_id
  WHERE c.product_id IN (SELECT product_id FROM product_catalog WHERE is_active)
  GROUP BY 1, 2
),
r AS (
  SELECT p.*, o.n, row_number() OVER (PARTITION BY p.product_id ORDER BY k DESC, o.n, companion_id) AS position
  FROM p JOIN o ON o.product_id = companion_id
)
SELECT r.product_id, position::INT AS position, companion_id, k AS orders_together, k / o.n AS confidence,
  (k / o.n) / (r.n / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN o USING (product_id) WHERE position <= 5
