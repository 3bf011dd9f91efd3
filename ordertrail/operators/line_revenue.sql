-- Every order line with its discounted revenue, exact and truncated toward zero.
SELECT *, CAST(trunc(CAST(price AS DECIMAL(38, 2)) * quantity * (100 - discount) * 0.01) AS BIGINT) AS revenue
FROM order_lines
