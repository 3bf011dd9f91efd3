-- The thirteen export columns of every landed row, as text, unchanged.
SELECT order_id, customer_id, order_date, product_id, category, price, quantity, discount,
       payment_method, city, state, delivery_time, return_flag
FROM order_feed
