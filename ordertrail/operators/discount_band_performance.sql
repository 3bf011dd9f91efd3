-- Per discount band of valid lines (return flag 0 or 1): lines, units, revenue, revenue share,
-- returned lines and return rate (half-up, 2 places). Band 0 is no discount; band k holds
-- discounts in ((k - 1) * 10, k * 10]; a missing or negative discount has no band.
WITH v AS (
    SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue,
           CASE WHEN discount = 0 THEN 0 WHEN discount > 0 THEN CAST(ceil(discount / 10) AS INTEGER) END AS band_index
    FROM order_lines WHERE return_flag IN (0, 1)
), b AS (
    SELECT band_index, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units_sold, sum(revenue) AS total_revenue,
           count(*) FILTER (WHERE return_flag = 1) AS returned_lines
    FROM v GROUP BY band_index
), t AS (SELECT sum(total_revenue) AS grand FROM b)
SELECT CASE WHEN band_index = 0 THEN '0' WHEN band_index > 0 THEN CAST((band_index - 1) * 10 + 1 AS VARCHAR) || '-' || CAST(band_index * 10 AS VARCHAR) END AS discount_band,
       band_index, lines, units_sold, total_revenue,
       CASE WHEN grand IS NULL OR grand = 0 OR total_revenue IS NULL THEN NULL
            ELSE sign(total_revenue) * ((abs(total_revenue) * 10000) // grand + CASE WHEN 2 * ((abs(total_revenue) * 10000) % grand) >= grand THEN 1 ELSE 0 END) / 100.0 END AS revenue_share_pct,
       returned_lines,
       ((returned_lines * 10000) // lines + CASE WHEN 2 * ((returned_lines * 10000) % lines) >= lines THEN 1 ELSE 0 END) / 100.0 AS return_rate_pct
FROM b, t
