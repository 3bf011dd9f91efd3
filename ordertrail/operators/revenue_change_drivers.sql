WITH v AS (
  SELECT customer_id AS c, date_trunc('month', order_date)::DATE AS m, trunc(price * quantity * (100 - discount) / 100)::BIGINT AS r
  FROM order_lines WHERE return_flag IN (0, 1) AND order_date IS NOT NULL
),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM v)),
spent AS (SELECT c, m, coalesce(sum(r), 0) AS r FROM v GROUP BY ALL),
firsts AS (SELECT c, min(m) AS first FROM v WHERE c IS NOT NULL GROUP BY c),
pairs AS (
  SELECT months.m, f.c, f.first, now.r AS now, past.r AS past
  FROM months CROSS JOIN firsts f
  LEFT JOIN spent now ON now.c = f.c AND now.m = months.m
  LEFT JOIN spent past ON past.c = f.c AND past.m = months.before
),
parts AS (
  SELECT m,
    sum(now) FILTER (first = m) AS new,
    sum(now) FILTER (first < m AND past IS NULL) AS reactivated,
    sum(now - past) FILTER (now > past) AS increased,
    sum(now - past) FILTER (now < past) AS decreased,
    -sum(past) FILTER (now IS NULL) AS lost
  FROM pairs GROUP BY m
)
SELECT m AS month,
  (SELECT sum(r) FROM spent s WHERE s.m = months.m)::BIGINT AS total_revenue,
  coalesce(new, 0)::BIGINT AS new_revenue,
  coalesce(reactivated, 0)::BIGINT AS reactivated_revenue,
  coalesce(increased, 0)::BIGINT AS increased_revenue,
  coalesce(decreased, 0)::BIGINT AS decreased_revenue,
  coalesce(lost, 0)::BIGINT AS lost_revenue,
  (coalesce((SELECT r FROM spent s WHERE s.m = months.m AND c IS NULL), 0)
    - coalesce((SELECT r FROM spent s WHERE s.m = months.before AND c IS NULL), 0))::BIGINT AS unknown_customer_change
FROM months LEFT JOIN parts USING (m)
