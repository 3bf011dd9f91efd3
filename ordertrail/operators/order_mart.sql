SELECT order_id,
  CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id,
  min(order_date) AS order_date,
  CASE WHEN count(DISTINCT payment_method) = 1 THEN min(payment_method) END AS payment_method,
  CASE WHEN count(DISTINCT city) = 1 THEN min(city) END AS city,
  CASE WHEN count(DISTINCT state) = 1 THEN min(state) END AS state,
  count(*) AS lines,
  count(DISTINCT product_id) AS products,
  coalesce(sum(quantity), 0)::BIGINT AS units,
  coalesce(sum(trunc(price * quantity * (100 - discount) / 100)::BIGINT), 0)::BIGINT AS revenue,
  count(*) FILTER (return_flag = 1) AS returned_lines
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
