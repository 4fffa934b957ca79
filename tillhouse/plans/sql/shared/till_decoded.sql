SELECT msg_offset, store_number AS store_id, product, quantity, price, total_amount, time_text,
       narrow_time AS event_time, narrow_time::DATE AS sale_date,
       TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)) AS amount
FROM message_values
WHERE topic = 'till_messages'
