SELECT * EXCLUDE (msg_offset, broker_time, sale_date, amount) FROM pos_decoded
