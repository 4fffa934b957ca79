SELECT topic, msg_offset,
       CASE WHEN coalesce(transaction_id, wide_time_text) IS NOT NULL THEN 'wide'
            WHEN coalesce(product, time_text) IS NOT NULL THEN 'narrow'
            ELSE 'unknown'
       END AS shape,
       transaction_id, store_id,
       if(shape = 'narrow', narrow_time, wide_time) AS event_time,
       product_id,
       if(shape = 'narrow', product, product_name) AS product_name,
       category, quantity,
       if(shape = 'narrow', price, unit_price) AS unit_price,
       total_amount, payment_method, customer_id
FROM message_values
WHERE topic IN ('pos_messages', 'till_messages')
