-- Per whole delivery day (delivery time rounded down) of valid lines: lines, returned lines,
-- return rate (half-up, 2 places) and the truncated revenue of returned lines.
WITH v AS (
    SELECT CAST(floor(delivery_time) AS INTEGER) AS delivery_days, return_flag,
           CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue
    FROM order_lines WHERE return_flag IN (0, 1)
), d AS (
    SELECT delivery_days, count(*) AS lines, count(*) FILTER (WHERE return_flag = 1) AS returned_lines,
           CAST(sum(CASE WHEN return_flag = 1 THEN revenue ELSE 0 END) AS BIGINT) AS revenue_lost_to_returns
    FROM v GROUP BY delivery_days
)
SELECT delivery_days, lines, returned_lines,
       ((returned_lines * 10000) // lines + CASE WHEN 2 * ((returned_lines * 10000) % lines) >= lines THEN 1 ELSE 0 END) / 100.0 AS return_rate_pct,
       revenue_lost_to_returns
FROM d
