WITH numbered AS (
    SELECT *, lead(event_time) OVER shelf AS next_time,
           count(*) FILTER (level > 0) OVER shelf AS run
    FROM stock_readings
    WINDOW shelf AS (PARTITION BY store_id, product ORDER BY event_time)
)
SELECT store_id, product, min(event_time) AS out_from,
       last(next_time ORDER BY event_time) AS back_at,
       (epoch_us(back_at) - epoch_us(out_from)) / 3.6e9 AS hours_out, count(*) AS reading_count
FROM numbered
WHERE level <= 0
GROUP BY store_id, product, run
