SELECT s.store_id, s.product, s.event_time, quantity, level AS stock_level,
       r.event_time AS reading_time,
       coalesce(quantity > 0 AND level <= 0, false) AS sold_without_stock
FROM till_lines s
ASOF LEFT JOIN stock_readings r
    ON s.store_id = r.store_id AND s.product = r.product AND s.event_time >= r.event_time
