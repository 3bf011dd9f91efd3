-- Retention of valid lines for offsets 0..12, half-up 1 place.
WITH cm AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM (SELECT * FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND return_flag IN (0, 1))
), c AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
), cnt AS (
    SELECT cohort_month, CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS offs,
           count(*) AS customers
    FROM c GROUP BY 1, 2
), s AS (
    SELECT cnt.*, max(customers) FILTER (WHERE offs = 0) OVER (PARTITION BY cohort_month) AS cohort_customers FROM cnt
)
SELECT cohort_month, cohort_customers, offs AS month_offset, customers AS active_customers,
       CASE WHEN (cohort_customers) IS NULL OR (cohort_customers) = 0 OR (customers * 100) IS NULL THEN NULL ELSE sign(customers * 100) * sign(cohort_customers) * ((2 * abs(CAST(customers * 100 AS HUGEINT)) * 10 + abs(cohort_customers)) // (2 * abs(cohort_customers))) / 10.0 END AS retention_pct
FROM s WHERE offs BETWEEN 0 AND 12
