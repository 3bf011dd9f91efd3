-- Per column: Spark type name and number of null values.
SELECT * FROM (VALUES
    ('order_id', 'bigint', (SELECT count(*) FILTER (WHERE order_id IS NULL) FROM order_lines)),
    ('customer_id', 'bigint', (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM order_lines)),
    ('order_date', 'date', (SELECT count(*) FILTER (WHERE order_date IS NULL) FROM order_lines)),
    ('product_id', 'bigint', (SELECT count(*) FILTER (WHERE product_id IS NULL) FROM order_lines)),
    ('category', 'string', (SELECT count(*) FILTER (WHERE category IS NULL) FROM order_lines)),
    ('price', 'decimal(12,2)', (SELECT count(*) FILTER (WHERE price IS NULL) FROM order_lines)),
    ('quantity', 'int', (SELECT count(*) FILTER (WHERE quantity IS NULL) FROM order_lines)),
    ('discount', 'decimal(5,2)', (SELECT count(*) FILTER (WHERE discount IS NULL) FROM order_lines)),
    ('payment_method', 'string', (SELECT count(*) FILTER (WHERE payment_method IS NULL) FROM order_lines)),
    ('city', 'string', (SELECT count(*) FILTER (WHERE city IS NULL) FROM order_lines)),
    ('state', 'string', (SELECT count(*) FILTER (WHERE state IS NULL) FROM order_lines)),
    ('delivery_time', 'decimal(9,2)', (SELECT count(*) FILTER (WHERE delivery_time IS NULL) FROM order_lines)),
    ('return_flag', 'int', (SELECT count(*) FILTER (WHERE return_flag IS NULL) FROM order_lines))
) AS t(column_name, data_type, null_count)
