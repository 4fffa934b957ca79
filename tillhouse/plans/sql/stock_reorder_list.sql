WITH levels AS (
    SELECT store_id, product, arg_max(level, event_time) AS stock_level
    FROM stock_readings
    WHERE event_time < '2024-04-01'
    GROUP BY ALL
), targets AS (
    SELECT store_id, product,
           ceil(sum(quantity) FILTER (quantity BETWEEN -1000 AND 1000) * 14 / 28)::BIGINT
               AS target_level,
           count(*) FILTER (quantity NOT BETWEEN -1000 AND 1000) AS implausible_lines
    FROM till_lines
    WHERE sale_date BETWEEN '2024-03-04' AND '2024-03-31'
    GROUP BY ALL
)
SELECT store_id, product, stock_level, target_level,
       target_level - greatest(stock_level, 0) AS order_units, implausible_lines
FROM levels JOIN targets USING (store_id, product)
WHERE order_units > 0
