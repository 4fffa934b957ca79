WITH levels AS (
    SELECT store_id, product, arg_max(level, event_time) AS stock_level
    FROM stock_readings
    WHERE event_time < '2024-04-01'
    GROUP BY ALL
), sold AS (
    SELECT store_id, product, sum(quantity) AS units
    FROM till_lines
    WHERE store_id IS NOT NULL AND product IS NOT NULL
      AND sale_date BETWEEN '2024-03-04' AND '2024-03-31'
    GROUP BY ALL
)
SELECT store_id, product, stock_level, coalesce(units, 0)::BIGINT AS units_28d,
       CASE WHEN stock_level IS NOT NULL AND units > 0
            THEN 28 * greatest(stock_level, 0)::BIGINT / units END AS days_of_cover,
       CASE WHEN stock_level IS NULL THEN 'uncounted'
            WHEN stock_level <= 0 THEN 'out'
            WHEN units_28d <= 0 THEN 'idle'
            WHEN days_of_cover < 7 THEN 'low'
            ELSE 'ok'
       END AS stock_status
FROM levels FULL JOIN sold USING (store_id, product)
