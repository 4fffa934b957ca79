WITH instants AS (
    SELECT store_id, product, event_time, max(exact_price) AS price, sum(quantity) AS units
    FROM (SELECT store_id, product, event_time, exact_price, quantity FROM till_lines)
    WHERE COLUMNS(*) IS NOT NULL AND quantity > 0
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, product ORDER BY event_time)
            - row_number() OVER (PARTITION BY store_id, product, price ORDER BY event_time) AS run
    FROM instants
)
SELECT store_id, product, min(event_time) AS valid_from,
       lead(valid_from) OVER (PARTITION BY store_id, product ORDER BY valid_from) AS valid_to,
       price::DOUBLE AS price, sum(units)::BIGINT AS total_quantity
FROM numbered
GROUP BY store_id, product, numbered.price, run
