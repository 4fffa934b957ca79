SELECT product_id,
       first(product_name ORDER BY event_time DESC, product_name DESC)
           FILTER (product_name <> '') AS product_name,
       first(category ORDER BY event_time DESC, category DESC) FILTER (category <> '') AS category,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT nullif(product_name, '')) AS name_count,
       count(DISTINCT store_id) AS store_count
FROM pos_lines
WHERE product_id <> ''
GROUP BY product_id
