WITH spans AS (
    SELECT store_id, product, lag(event_time) OVER shelf AS from_time, event_time AS to_time,
           lag(level) OVER shelf AS opening_level, level AS closing_level
    FROM stock_readings
    WINDOW shelf AS (PARTITION BY store_id, product ORDER BY event_time)
    QUALIFY from_time IS NOT NULL
), sold AS (
    SELECT spans.*, coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM spans LEFT JOIN till_lines s
        ON s.store_id = spans.store_id AND s.product = spans.product
       AND s.event_time > from_time AND s.event_time <= to_time
    GROUP BY ALL
)
SELECT *, units_sold + closing_level - opening_level AS unexplained_units FROM sold
