SELECT topic, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
       END AS json_type,
       count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       list_contains(CASE topic
           WHEN 'pos_messages' THEN [
               'transaction_id', 'store_id', 'event_time', 'product_id', 'product_name', 'category',
               'quantity', 'unit_price', 'total_amount', 'payment_method', 'customer_id']
           WHEN 'till_messages' THEN [
               'store_id', 'product', 'quantity', 'price', 'total_amount', 'timestamp']
           ELSE ['store_id', 'product', 'new_stock_level', 'timestamp']
       END, field.key) AS is_declared
FROM message_bodies, json_each(body) AS field
GROUP BY ALL
