SELECT store_id, product, sale_date, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DOUBLE AS total_sales
FROM (FROM till_lines UNION ALL BY NAME FROM till_decoded)
GROUP BY ALL
