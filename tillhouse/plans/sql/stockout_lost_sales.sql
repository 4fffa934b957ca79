WITH spells AS (
    SELECT store_id, product, level > 0 AS in_stock, greatest(event_time, '2024-01-08') AS since,
           lead(since, 1, TIMESTAMP '2024-04-01')
               OVER (PARTITION BY store_id, product ORDER BY event_time) AS until
    FROM stock_readings
    WHERE event_time < '2024-04-01'
), sold AS (
    SELECT *, epoch_us(until) - epoch_us(since) AS micros,
           (SELECT coalesce(sum(quantity), 0) FROM till_lines s
            WHERE s.store_id = spells.store_id AND s.product = spells.product
              AND s.event_time >= since AND s.event_time < until
              AND quantity BETWEEN -1000 AND 1000) AS units
    FROM spells
), shelves AS (
    SELECT store_id, product, sum(if(in_stock, micros, 0)) / sum(micros) AS availability,
           sum(if(in_stock, units, 0))::BIGINT AS units_in_stock,
           sum(if(in_stock, 0, units))::BIGINT AS units_out_of_stock
    FROM sold
    GROUP BY ALL
)
SELECT *, CASE WHEN availability > 0 THEN
              greatest(units_in_stock * (1 - availability) / availability - units_out_of_stock, 0)
          END AS lost_units,
       (SELECT count(*) FROM till_lines s
        WHERE s.store_id = shelves.store_id AND s.product = shelves.product
          AND sale_date BETWEEN '2024-01-08' AND '2024-03-31'
          AND quantity NOT BETWEEN -1000 AND 1000) AS implausible_lines
FROM shelves
WHERE availability < 1
