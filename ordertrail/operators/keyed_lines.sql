-- Every line with a dense key 1..n in ascending order of all columns, nulls first.
SELECT *, row_number() OVER (
    ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST, product_id NULLS FIRST,
             category COLLATE "binary" NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, discount NULLS FIRST,
             payment_method COLLATE "binary" NULLS FIRST, city COLLATE "binary" NULLS FIRST,
             state COLLATE "binary" NULLS FIRST, delivery_time NULLS FIRST, return_flag NULLS FIRST) AS item_order_id
FROM order_lines
