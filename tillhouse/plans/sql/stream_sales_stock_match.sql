SELECT s.msg_offset AS sale_offset, r.msg_offset AS stock_offset, store_id, product,
       s.event_time AS sale_time, quantity, r.event_time AS reading_time, new_stock_level
FROM till_decoded s JOIN stock_decoded r USING (store_id, product)
WHERE r.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 10 MINUTE
