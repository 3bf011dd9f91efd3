-- Customers per purchase-count bucket with value, tenure and revenue share; half-up.
WITH v AS (SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue FROM order_lines WHERE return_flag IN (0, 1) AND customer_id IS NOT NULL),
life AS (
    SELECT customer_id, count(DISTINCT order_id) AS purchase_count, CAST(sum(revenue) AS BIGINT) AS lifetime_value,
           min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
           CAST(max(order_date) - min(order_date) AS INTEGER) AS customer_lifetime_days
    FROM v GROUP BY customer_id
), b AS (
    SELECT CASE WHEN purchase_count = 1 THEN '1 Purchase' WHEN purchase_count <= 3 THEN '2-3 Purchases'
                WHEN purchase_count <= 6 THEN '4-6 Purchases' ELSE '7+ Purchases' END AS purchase_frequency, *
    FROM life WHERE purchase_count > 0
), g AS (
    SELECT purchase_frequency, count(*) AS customer_count, CAST(sum(lifetime_value) AS BIGINT) AS segment_revenue,
           count(lifetime_value) AS valued, sum(customer_lifetime_days) AS days, count(customer_lifetime_days) AS dated
    FROM b GROUP BY purchase_frequency
), t AS (SELECT sum(customer_count) AS n, sum(segment_revenue) AS rev FROM g)
SELECT purchase_frequency, customer_count, CASE WHEN (t.n) IS NULL OR (t.n) = 0 OR (customer_count * 100) IS NULL THEN NULL ELSE sign(customer_count * 100) * sign(t.n) * ((2 * abs(CAST(customer_count * 100 AS HUGEINT)) * 100 + abs(t.n)) // (2 * abs(t.n))) / 100.0 END AS pct_of_customers,
       CASE WHEN (valued) IS NULL OR (valued) = 0 OR (segment_revenue) IS NULL THEN NULL ELSE sign(segment_revenue) * sign(valued) * ((2 * abs(CAST(segment_revenue AS HUGEINT)) * 100 + abs(valued)) // (2 * abs(valued))) / 100.0 END AS avg_clv, segment_revenue, CASE WHEN (dated) IS NULL OR (dated) = 0 OR (days) IS NULL THEN NULL ELSE sign(days) * sign(dated) * ((2 * abs(CAST(days AS HUGEINT)) * 1 + abs(dated)) // (2 * abs(dated))) / 1.0 END AS avg_customer_tenure_days,
       CASE WHEN (t.rev) IS NULL OR (t.rev) = 0 OR (segment_revenue * 100) IS NULL THEN NULL ELSE sign(segment_revenue * 100) * sign(t.rev) * ((2 * abs(CAST(segment_revenue * 100 AS HUGEINT)) * 100 + abs(t.rev)) // (2 * abs(t.rev))) / 100.0 END AS revenue_contribution_pct
FROM g, t
