SELECT store_id, product, sale_date, sum(quantity)::BIGINT AS units, sum(amount) AS sales
FROM till_lines
GROUP BY ALL
