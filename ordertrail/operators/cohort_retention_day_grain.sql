-- Cohorts by first purchase day; month_number = whole months from that day to the first day of
-- the line's month (0 when negative); integer percent against the cohort's smallest month_number.
WITH base AS (SELECT * FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(order_date) AS cohort_day FROM base GROUP BY customer_id),
nums AS (
    SELECT DISTINCT b.customer_id, f.cohort_day,
           CAST(greatest(0, (year(b.order_date) * 12 + month(b.order_date)) - (year(f.cohort_day) * 12 + month(f.cohort_day))
                            - CASE WHEN day(f.cohort_day) > 1 THEN 1 ELSE 0 END) AS INTEGER) AS month_number
    FROM base b JOIN firsts f USING (customer_id)
), cnt AS (SELECT cohort_day, month_number, count(*) AS customers FROM nums GROUP BY 1, 2)
SELECT cohort_day, month_number, customers,
       CAST((customers * 100) // first_value(customers) OVER (PARTITION BY cohort_day ORDER BY month_number) AS BIGINT) AS retention_pct
FROM cnt
