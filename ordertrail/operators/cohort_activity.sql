-- Distinct active customers per first-purchase month and month offset, all lines.
WITH cm AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM (SELECT * FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
), c AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
), cnt AS (
    SELECT cohort_month, CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS offs,
           count(*) AS customers
    FROM c GROUP BY 1, 2
)
SELECT cohort_month, offs AS month_no, customers FROM cnt
