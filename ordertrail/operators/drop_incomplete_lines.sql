-- Order lines with a value in every column; repeated complete rows stay repeated.
SELECT * FROM order_lines
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
  AND category IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
  AND payment_method IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND delivery_time IS NOT NULL
  AND return_flag IS NOT NULL
