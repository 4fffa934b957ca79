SELECT store_id, date_trunc('minute', event_time) AS window_start, count(*) AS transaction_count,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales
FROM pos_decoded
WHERE event_time IS NOT NULL
GROUP BY ALL
