-- One-row overview: rows, columns, date range, distinct customers, null cells and
-- null cells per row as a percent (half-even, 2 places).
WITH a AS (
    SELECT count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date,
           count(DISTINCT customer_id) AS customers,
           CAST(sum((order_id IS NULL)::INT + (customer_id IS NULL)::INT + (order_date IS NULL)::INT + (product_id IS NULL)::INT
               + (category IS NULL)::INT + (price IS NULL)::INT + (quantity IS NULL)::INT + (discount IS NULL)::INT
               + (payment_method IS NULL)::INT + (city IS NULL)::INT + (state IS NULL)::INT + (delivery_time IS NULL)::INT
               + (return_flag IS NULL)::INT) AS BIGINT) AS null_cells
    FROM order_lines
)
SELECT row_count, 13 AS column_count, first_date, last_date, customers, null_cells,
       round_even(CAST(null_cells AS DECIMAL(38, 0)) * 100 / row_count, 2)::DOUBLE AS missing_pct
FROM a
