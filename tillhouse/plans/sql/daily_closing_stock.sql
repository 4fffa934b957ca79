WITH calendar AS (
    SELECT *, DATE '2024-01-08' + unnest(range(84))::INT AS stock_date
    FROM (SELECT DISTINCT store_id, product FROM stock_readings)
)
SELECT c.*, level AS closing_stock, event_time AS reading_time,
       (stock_date - event_time::DATE)::INT AS days_stale
FROM calendar c
ASOF JOIN stock_readings r
    ON c.store_id = r.store_id AND c.product = r.product
   AND (stock_date + 1)::TIMESTAMP > event_time
