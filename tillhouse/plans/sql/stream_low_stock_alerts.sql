WITH accepted AS (
    SELECT msg_offset, store_id, product, event_time, new_stock_level
    FROM stock_decoded
    WHERE COLUMNS(*) IS NOT NULL AND event_time <= broker_time + INTERVAL 1 HOUR
    QUALIFY (event_time <= max(event_time) OVER (
        PARTITION BY store_id, product ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT *, lag(new_stock_level) OVER (PARTITION BY store_id, product ORDER BY msg_offset)
              AS previous_level
FROM accepted
QUALIFY new_stock_level <= 5 AND (previous_level IS NULL OR previous_level > 5)
