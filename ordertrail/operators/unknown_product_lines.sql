-- Product ids on order lines that the catalog does not know, with lines and distinct orders.
SELECT l.product_id, count(*) AS lines, count(DISTINCT l.order_id) AS orders
FROM order_lines l
WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = l.product_id)
GROUP BY l.product_id
