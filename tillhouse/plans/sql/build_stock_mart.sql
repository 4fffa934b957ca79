SELECT * FROM stock_lines
QUALIFY row_number() OVER (
    PARTITION BY store_id, product ORDER BY event_time DESC, new_stock_level DESC
) = 1
