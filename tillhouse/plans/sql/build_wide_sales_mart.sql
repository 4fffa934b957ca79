SELECT store_id, sale_date, product_id, product_name, category,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales,
       count(*) AS transaction_count
FROM pos_lines
GROUP BY ALL
