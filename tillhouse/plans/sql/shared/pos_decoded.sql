SELECT msg_offset, broker_time, transaction_id, store_id, wide_time AS event_time, product_id,
       product_name, category, quantity, unit_price, total_amount, payment_method, customer_id,
       wide_time::DATE AS sale_date, TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)) AS amount
FROM message_values
WHERE topic = 'pos_messages'
