-- Lines flagged above zero, marking the suspect flag value 75.
SELECT return_flag, CASE WHEN return_flag = 75 THEN 1 ELSE 0 END AS result
FROM order_lines WHERE return_flag > 0 ORDER BY return_flag
