-- Revenue share of the top ceil(0.2 n) customers by valid-line revenue (0 when unknown).
WITH v AS (SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue FROM order_lines WHERE return_flag IN (0, 1) AND customer_id IS NOT NULL),
per AS (SELECT customer_id, coalesce(sum(revenue), 0) AS revenue FROM v GROUP BY customer_id),
ranked AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC) AS rn, count(*) OVER () AS n FROM per),
agg AS (
    SELECT CAST(any_value(n) AS BIGINT) AS customers, CAST(ceil(any_value(n) * 0.2) AS BIGINT) AS top_customers,
           CAST(sum(revenue) FILTER (WHERE rn <= ceil(n * 0.2)) AS BIGINT) AS top_revenue, CAST(sum(revenue) AS BIGINT) AS total_revenue
    FROM ranked
)
SELECT customers, top_customers, top_revenue, total_revenue, CASE WHEN (total_revenue) IS NULL OR (total_revenue) = 0 OR (top_revenue * 100) IS NULL THEN NULL ELSE sign(top_revenue * 100) * sign(total_revenue) * ((2 * abs(CAST(top_revenue * 100 AS HUGEINT)) * 100 + abs(total_revenue)) // (2 * abs(total_revenue))) / 100.0 END AS top_share_pct FROM agg
