SELECT * EXCLUDE (broker_time, sale_date, amount) FROM pos_decoded
