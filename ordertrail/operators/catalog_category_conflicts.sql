-- Lines whose category text differs exactly from their product's catalog category.
SELECT l.product_id, l.category AS line_category, c.category AS catalog_category, count(*) AS lines
FROM order_lines l JOIN product_catalog c ON c.product_id = l.product_id
WHERE l.category IS NOT NULL AND l.category <> c.category
GROUP BY l.product_id, l.category, c.category
