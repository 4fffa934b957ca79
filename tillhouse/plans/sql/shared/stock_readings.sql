-- Complete readings, with the highest level where several share an instant.
SELECT store_id, product, event_time, max(new_stock_level) AS level
FROM stock_lines
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
