-- Per payment method and order month of valid lines: lines, returned lines and return rate
-- (half-up, 2 places).
WITH m AS (
    SELECT payment_method, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
           count(*) FILTER (WHERE return_flag = 1) AS returned_lines
    FROM order_lines WHERE return_flag IN (0, 1)
    GROUP BY payment_method, month
)
SELECT payment_method, month, lines, returned_lines,
       ((returned_lines * 10000) // lines + CASE WHEN 2 * ((returned_lines * 10000) % lines) >= lines THEN 1 ELSE 0 END) / 100.0 AS return_rate_pct
FROM m
