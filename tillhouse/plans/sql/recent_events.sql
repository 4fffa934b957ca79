SELECT * EXCLUDE (sale_date, amount) FROM pos_lines WHERE event_time > '2024-03-30 00:00:00'
