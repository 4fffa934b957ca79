SELECT store_id, product, new_stock_level, event_time
FROM (FROM stock_lines UNION ALL BY NAME FROM stock_decoded)
QUALIFY row_number() OVER (
    PARTITION BY store_id, product ORDER BY event_time DESC, new_stock_level DESC
) = 1
