WITH sales AS (SELECT * EXCLUDE (msg_offset, broker_time, sale_date, amount) FROM pos_decoded)
SELECT DISTINCT * FROM sales WHERE transaction_id <> ''
UNION ALL
SELECT * FROM sales WHERE coalesce(transaction_id, '') = ''
