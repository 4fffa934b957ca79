-- Wide transactions with their UTC time and day, and their amount in exact cents.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
       make_timestamp(epoch_us(event_time))::DATE AS sale_date,
       TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)) AS amount
FROM pos_transactions
