WITH flagged AS (
    SELECT *, event_time > lag(event_time) OVER visitor + INTERVAL 30 MINUTE AS is_new
    FROM pos_decoded
    WHERE store_id IS NOT NULL AND event_time IS NOT NULL AND customer_id <> ''
    WINDOW visitor AS (PARTITION BY customer_id, store_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (is_new)
                  OVER (PARTITION BY customer_id, store_id ORDER BY event_time) AS visit
    FROM flagged
)
SELECT customer_id, store_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS transaction_count, sum(amount)::DOUBLE AS total_sales
FROM numbered
GROUP BY customer_id, store_id, visit
