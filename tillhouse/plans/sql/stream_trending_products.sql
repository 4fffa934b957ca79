WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           product_id, quantity
    FROM pos_decoded
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, product_id))::INT
           AS trend_rank,
       product_id, sum(quantity)::BIGINT AS total_quantity
FROM windowed
GROUP BY window_start, product_id
QUALIFY trend_rank <= 5
