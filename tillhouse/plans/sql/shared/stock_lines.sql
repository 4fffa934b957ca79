SELECT store_id, product, new_stock_level, make_timestamp(epoch_us(event_time)) AS event_time
FROM inventory_updates
