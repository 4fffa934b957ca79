WITH spells AS (
    SELECT store_id, product, greatest(level, 0)::HUGEINT AS on_hand,
           greatest(event_time, '2024-03-01') AS since,
           lead(since, 1, TIMESTAMP '2024-04-01')
               OVER (PARTITION BY store_id, product ORDER BY event_time) AS until
    FROM stock_readings
    WHERE event_time < '2024-04-01'
), shelves AS (
    SELECT store_id, product, min(since) AS span_start,
           sum(on_hand * (epoch_us(until) - epoch_us(since)))
               / sum(epoch_us(until) - epoch_us(since)) AS average_stock
    FROM spells
    GROUP BY ALL
)
SELECT shelves.store_id, shelves.product, average_stock,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       units_sold / nullif(average_stock, 0) AS turnover
FROM shelves LEFT JOIN till_lines s
    ON s.store_id = shelves.store_id AND s.product = shelves.product
   AND s.event_time >= span_start AND s.event_time < '2024-04-01'
GROUP BY shelves.store_id, shelves.product, average_stock
