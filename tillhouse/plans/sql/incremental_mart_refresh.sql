SELECT store_id, sale_date, product_id, product_name, category,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales,
       count(*) AS transaction_count,
       sum(count(msg_offset)) OVER (PARTITION BY sale_date) > 0 AS refreshed
FROM (FROM pos_lines UNION ALL BY NAME FROM pos_decoded)
GROUP BY store_id, sale_date, product_id, product_name, category
