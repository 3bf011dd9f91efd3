WITH l AS (SELECT *, trunc(price * quantity * (100 - discount) / 100)::BIGINT AS revenue FROM order_lines WHERE return_flag IN (0, 1)),
s AS (
  SELECT c.product_id, c.product_name, c.brand, c.category, c.is_active, count(DISTINCT order_id) AS orders,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(revenue), 0)::BIGINT AS total_revenue, max(order_date) AS last_sale_date,
    sum((list_price * 100)::HUGEINT * quantity) FILTER (revenue IS NOT NULL) AS at_list
  FROM product_catalog c LEFT JOIN l ON l.product_id = c.product_id
  GROUP BY ALL
)
SELECT product_id, product_name, brand, category, is_active, orders, units_sold, total_revenue, last_sale_date,
  CASE WHEN at_list <> 0 THEN ((2 * total_revenue::HUGEINT * 1000000 + at_list) // (2 * at_list)) / 100 END AS realised_price_pct,
  rank() OVER (ORDER BY total_revenue DESC)::INT AS revenue_rank,
  100 * sum(total_revenue) OVER (ORDER BY total_revenue DESC) / nullif(sum(total_revenue) OVER (), 0) AS cumulative_revenue_pct
FROM s
