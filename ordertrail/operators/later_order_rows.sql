-- Every line after the first of its order, numbered by date within the order.
SELECT order_id, rn FROM (
    SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY order_date) AS INTEGER) AS rn
    FROM order_lines WHERE order_id IS NOT NULL
) WHERE rn > 1
