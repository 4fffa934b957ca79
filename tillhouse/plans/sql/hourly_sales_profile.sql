WITH hours AS (
    SELECT store_id, isodow(event_time)::INT AS week_day, hour(event_time)::INT AS hour_of_day,
           count(*) AS transaction_count, sum(amount)::DOUBLE AS total_sales
    FROM pos_lines
    WHERE store_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, transaction_count / sum(transaction_count) OVER store AS traffic_share,
       transaction_count = max(transaction_count) OVER store AS is_peak
FROM hours
WINDOW store AS (PARTITION BY store_id)
