WITH returned AS (SELECT *, row_number() OVER () AS line FROM pos_lines WHERE quantity < 0)
SELECT r.transaction_id AS return_id, r.event_time AS return_time, r.customer_id, r.product_id,
       r.quantity, s.transaction_id AS sale_id, s.event_time AS sale_time
FROM returned r
LEFT JOIN (FROM pos_lines WHERE quantity > 0 AND customer_id <> '') s
    ON s.customer_id = r.customer_id AND s.product_id = r.product_id
   AND s.event_time BETWEEN r.event_time - INTERVAL 720 HOUR AND r.event_time
QUALIFY row_number() OVER (PARTITION BY line ORDER BY sale_time DESC, sale_id DESC) = 1
