-- Per month of all dated lines: three-letter month label and the sum of unit prices.
SELECT date_trunc('month', order_date)::DATE AS month, strftime(date_trunc('month', order_date), '%b') AS month_label,
       CAST(sum(price) AS DECIMAL(22, 2)) AS curr_mon_rev
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
