SELECT * EXCLUDE (msg_offset, broker_time) FROM stock_decoded
