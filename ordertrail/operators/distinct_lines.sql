-- One row per distinct order line (all 13 columns; nulls equal).
SELECT DISTINCT * FROM order_lines
