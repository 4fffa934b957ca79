SELECT msg_offset, broker_time,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN (transaction_id <> '' AND store_id <> '' AND product_id <> '') IS NOT TRUE
                THEN 'missing_id'
            WHEN wide_time IS NULL THEN 'bad_time'
            WHEN quantity IS NULL OR total_amount IS NULL THEN 'bad_number'
       END AS reason,
       octet_length(payload) AS payload_bytes
FROM message_values
WHERE topic = 'pos_messages' AND reason IS NOT NULL
