-- Per category and order month of valid lines: lines, returned lines, return rate (half-up,
-- 2 places) and the truncated revenue of returned lines.
WITH m AS (
    SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
           count(*) FILTER (WHERE return_flag = 1) AS returned_lines,
           CAST(sum(CASE WHEN return_flag = 1 THEN CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT)
                     ELSE 0 END) AS BIGINT) AS revenue_lost_to_returns
    FROM order_lines WHERE return_flag IN (0, 1)
    GROUP BY category, month
)
SELECT category, month, lines, returned_lines,
       ((returned_lines * 10000) // lines + CASE WHEN 2 * ((returned_lines * 10000) % lines) >= lines THEN 1 ELSE 0 END) / 100.0 AS return_rate_pct,
       revenue_lost_to_returns
FROM m
