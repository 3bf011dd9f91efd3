-- Landed lines typed strictly after keeping the earliest copy of each (file without '.resend',
-- line number); lines that do not parse are left out.
WITH keyed AS (
    SELECT *, regexp_replace(source_file, '\.resend$', '') AS base_file,
           row_number() OVER (PARTITION BY regexp_replace(source_file, '\.resend$', ''), source_line
                              ORDER BY loaded_at, source_file COLLATE "binary", order_id COLLATE "binary" NULLS FIRST,
                                       customer_id COLLATE "binary" NULLS FIRST, order_date COLLATE "binary" NULLS FIRST,
                                       product_id COLLATE "binary" NULLS FIRST, category COLLATE "binary" NULLS FIRST,
                                       price COLLATE "binary" NULLS FIRST, quantity COLLATE "binary" NULLS FIRST,
                                       discount COLLATE "binary" NULLS FIRST, payment_method COLLATE "binary" NULLS FIRST,
                                       city COLLATE "binary" NULLS FIRST, state COLLATE "binary" NULLS FIRST,
                                       delivery_time COLLATE "binary" NULLS FIRST, return_flag COLLATE "binary" NULLS FIRST) AS copy_no
    FROM order_feed
), kept AS (
    SELECT * EXCLUDE (copy_no) FROM keyed WHERE copy_no = 1
), t AS (
    SELECT *,
        nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS t_order_id,
        nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS t_customer_id,
        nullif(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS t_order_date,
        nullif(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS t_product_id,
        nullif(regexp_replace(price, '^\s+|\s+$', '', 'g'), '') AS t_price,
        nullif(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '') AS t_quantity,
        nullif(regexp_replace(discount, '^\s+|\s+$', '', 'g'), '') AS t_discount,
        nullif(regexp_replace(delivery_time, '^\s+|\s+$', '', 'g'), '') AS t_delivery_time,
        nullif(regexp_replace(return_flag, '^\s+|\s+$', '', 'g'), '') AS t_return_flag
    FROM kept
), p AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_order_id, '[+-]?[0-9]+') THEN TRY_CAST(t_order_id AS BIGINT) END AS v_order_id,
        CASE WHEN regexp_full_match(t_customer_id, '[+-]?[0-9]+') THEN TRY_CAST(t_customer_id AS BIGINT) END AS v_customer_id,
        CASE WHEN regexp_full_match(t_order_date, '[0-9]{2}-[0-9]{2}-([0-9]{2}|[0-9]{4})') THEN TRY_CAST(
            CASE WHEN length(split_part(t_order_date, '-', 3)) = 4 THEN split_part(t_order_date, '-', 3)
                 WHEN CAST(split_part(t_order_date, '-', 3) AS INTEGER) < 70 THEN CAST(2000 + CAST(split_part(t_order_date, '-', 3) AS INTEGER) AS VARCHAR)
                 ELSE CAST(1900 + CAST(split_part(t_order_date, '-', 3) AS INTEGER) AS VARCHAR) END
            || '-' || split_part(t_order_date, '-', 2) || '-' || split_part(t_order_date, '-', 1) AS DATE) END AS v_order_date,
        CASE WHEN regexp_full_match(t_product_id, '[+-]?[0-9]+') THEN TRY_CAST(t_product_id AS BIGINT) END AS v_product_id,
        CASE WHEN regexp_full_match(t_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND TRY_CAST(t_price AS DECIMAL(38, 18)) = TRY_CAST(t_price AS DECIMAL(12, 2)) THEN TRY_CAST(t_price AS DECIMAL(12, 2)) END AS v_price,
        CASE WHEN regexp_full_match(t_quantity, '[+-]?[0-9]+') THEN TRY_CAST(t_quantity AS INTEGER) END AS v_quantity,
        CASE WHEN regexp_full_match(t_discount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND TRY_CAST(t_discount AS DECIMAL(38, 18)) = TRY_CAST(t_discount AS DECIMAL(5, 2)) THEN TRY_CAST(t_discount AS DECIMAL(5, 2)) END AS v_discount,
        CASE WHEN regexp_full_match(t_delivery_time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND TRY_CAST(t_delivery_time AS DECIMAL(38, 18)) = TRY_CAST(t_delivery_time AS DECIMAL(9, 2)) THEN TRY_CAST(t_delivery_time AS DECIMAL(9, 2)) END AS v_delivery_time,
        CASE WHEN regexp_full_match(t_return_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND TRY_CAST(t_return_flag AS DECIMAL(38, 18)) = floor(TRY_CAST(t_return_flag AS DECIMAL(38, 18)))
             THEN TRY_CAST(TRY_CAST(t_return_flag AS DECIMAL(38, 18)) AS INTEGER) END AS v_return_flag
    FROM t
), typed AS (
    SELECT *, coalesce(
        CASE WHEN t_order_id IS NOT NULL AND v_order_id IS NULL THEN 'order_id' END,
        CASE WHEN t_customer_id IS NOT NULL AND v_customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN t_order_date IS NOT NULL AND v_order_date IS NULL THEN 'order_date' END,
        CASE WHEN t_product_id IS NOT NULL AND v_product_id IS NULL THEN 'product_id' END,
        CASE WHEN t_price IS NOT NULL AND v_price IS NULL THEN 'price' END,
        CASE WHEN t_quantity IS NOT NULL AND v_quantity IS NULL THEN 'quantity' END,
        CASE WHEN t_discount IS NOT NULL AND v_discount IS NULL THEN 'discount' END,
        CASE WHEN t_delivery_time IS NOT NULL AND v_delivery_time IS NULL THEN 'delivery_time' END,
        CASE WHEN t_return_flag IS NOT NULL AND v_return_flag IS NULL THEN 'return_flag' END) AS fail_column
    FROM p
), accepted AS (
    SELECT v_order_id AS order_id, v_customer_id AS customer_id, v_order_date AS order_date, v_product_id AS product_id,
           category, v_price AS price, v_quantity AS quantity, v_discount AS discount, payment_method, city, state,
           v_delivery_time AS delivery_time, v_return_flag AS return_flag, source_file, source_line
    FROM typed WHERE fail_column IS NULL
)
SELECT * FROM accepted
