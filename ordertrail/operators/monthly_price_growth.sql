-- Month-over-month growth of the monthly sum of unit prices, half-up 2 places with integer arithmetic.
WITH m AS (
    SELECT date_trunc('month', order_date)::DATE AS month, strftime(date_trunc('month', order_date), '%b') AS month_label,
           CAST(sum(price) AS DECIMAL(22, 2)) AS curr_mon_rev
    FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
), w AS (SELECT *, lag(curr_mon_rev) OVER (ORDER BY month) AS prev_mon_rev FROM m),
c AS (SELECT *, CAST((curr_mon_rev - prev_mon_rev) * 100 AS HUGEINT) AS dn, CAST(prev_mon_rev * 100 AS HUGEINT) AS pd FROM w)
SELECT month, month_label, curr_mon_rev, prev_mon_rev,
       CASE WHEN pd IS NULL OR pd = 0 THEN NULL
            ELSE sign(dn) * sign(pd) * ((2 * abs(dn) * 10000 + abs(pd)) // (2 * abs(pd))) / 100.0 END AS mom_growth_pct
FROM c
