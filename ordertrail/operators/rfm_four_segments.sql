-- Workbook RFM: all lines, recency from 2024-02-01, distinct orders, sum of unit prices;
-- NTILE(5) quintiles with 5 best and four segments.
WITH m AS (
    SELECT customer_id, CAST(DATE '2024-02-01' - max(order_date) AS INTEGER) AS recency,
           count(DISTINCT order_id) AS frequency, CAST(sum(price) AS DECIMAL(22, 2)) AS monetary
    FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), s AS (
    SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
    FROM m
)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CASE WHEN r_score = 5 AND f_score = 5 AND m_score = 5 THEN 'champions'
            WHEN r_score >= 4 AND f_score >= 4 THEN 'loyal_customer'
            WHEN r_score <= 2 THEN 'at_risk' ELSE 'other' END AS segment
FROM s
