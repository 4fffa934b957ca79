SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id
FROM pos_lines
WHERE quantity > 0 AND customer_id <> ''
  AND store_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
