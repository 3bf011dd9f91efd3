-- The twenty customers with the most valid-line revenue; rank with gaps; share of all revenue
-- half-up 3 places; days since the last purchase as of 2024-02-01.
WITH v AS (SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue FROM order_lines WHERE return_flag IN (0, 1) AND customer_id IS NOT NULL),
per AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_purchases, count(DISTINCT date_trunc('month', order_date)) AS months_active,
           CAST(sum(revenue) AS BIGINT) AS total_lifetime_value, count(revenue) AS priced, max(order_date) AS last_purchase_date
    FROM v GROUP BY customer_id
), t AS (SELECT sum(revenue) AS grand FROM v),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_lifetime_value DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM per)
SELECT customer_id, total_purchases, months_active, total_lifetime_value, CASE WHEN (priced) IS NULL OR (priced) = 0 OR (total_lifetime_value) IS NULL THEN NULL ELSE sign(total_lifetime_value) * sign(priced) * ((2 * abs(CAST(total_lifetime_value AS HUGEINT)) * 100 + abs(priced)) // (2 * abs(priced))) / 100.0 END AS avg_order_value,
       last_purchase_date, CAST(DATE '2024-02-01' - last_purchase_date AS INTEGER) AS days_since_last_purchase, revenue_rank,
       CASE WHEN (t.grand) IS NULL OR (t.grand) = 0 OR (total_lifetime_value * 100) IS NULL THEN NULL ELSE sign(total_lifetime_value * 100) * sign(t.grand) * ((2 * abs(CAST(total_lifetime_value * 100 AS HUGEINT)) * 1000 + abs(t.grand)) // (2 * abs(t.grand))) / 1000.0 END AS pct_of_total_revenue
FROM r, t ORDER BY total_lifetime_value DESC NULLS LAST, customer_id LIMIT 20
