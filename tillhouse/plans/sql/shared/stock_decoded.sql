SELECT msg_offset, broker_time, store_number AS store_id, product, new_stock_level, time_text,
       narrow_time AS event_time
FROM message_values
WHERE topic = 'inventory_messages'
