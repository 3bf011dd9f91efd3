-- The earliest line of each (order, product) pair; lines missing either id stay.
SELECT order_id, customer_id, order_date, product_id, category, price, quantity, discount,
       payment_method, city, state, delivery_time, return_flag
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY order_date NULLS LAST, customer_id NULLS LAST, category COLLATE "binary" NULLS LAST, price NULLS LAST,
                 quantity NULLS LAST, discount NULLS LAST, payment_method COLLATE "binary" NULLS LAST,
                 city COLLATE "binary" NULLS LAST, state COLLATE "binary" NULLS LAST, delivery_time NULLS LAST,
                 return_flag NULLS LAST) AS rn
    FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM order_lines WHERE order_id IS NULL OR product_id IS NULL
