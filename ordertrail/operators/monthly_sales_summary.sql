-- Per month of all dated lines: label like Jan-22, distinct customers and orders, sum of unit prices.
SELECT date_trunc('month', order_date)::DATE AS month, strftime(date_trunc('month', order_date), '%b-%y') AS month_label,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT order_id) AS total_orders,
       CAST(sum(price) AS DECIMAL(22, 2)) AS revenue
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
