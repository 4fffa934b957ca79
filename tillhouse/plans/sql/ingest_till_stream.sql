SELECT * EXCLUDE (msg_offset, sale_date, amount) FROM till_decoded
