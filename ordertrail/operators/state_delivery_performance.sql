-- Per state of valid lines: lines, lines with a delivery time, mean delivery days (half-up,
-- 2 places, exact), median delivery days (interpolated), returned lines and return rate
-- (half-up, 2 places).
WITH s AS (
    SELECT state, count(*) AS lines, count(delivery_time) AS timed_lines,
           CAST(sum(delivery_time * 100) AS HUGEINT) AS delivery_hundredths,
           CAST(quantile_cont(CAST(delivery_time AS DOUBLE), 0.5) AS DOUBLE) AS median_delivery_days,
           count(*) FILTER (WHERE return_flag = 1) AS returned_lines
    FROM order_lines WHERE return_flag IN (0, 1)
    GROUP BY state
)
SELECT state, lines, timed_lines,
       CASE WHEN timed_lines = 0 THEN NULL
            ELSE sign(delivery_hundredths) * ((abs(delivery_hundredths) * 100) // (timed_lines * 100)
                 + CASE WHEN 2 * ((abs(delivery_hundredths) * 100) % (timed_lines * 100)) >= timed_lines * 100 THEN 1 ELSE 0 END) / 100.0 END AS mean_delivery_days,
       median_delivery_days, returned_lines,
       ((returned_lines * 10000) // lines + CASE WHEN 2 * ((returned_lines * 10000) % lines) >= lines THEN 1 ELSE 0 END) / 100.0 AS return_rate_pct
FROM s
