SELECT sale_date, store_id, product, units AS total_quantity, sales::DOUBLE AS total_sales
FROM till_mart
WHERE sale_date BETWEEN '2024-03-01' AND '2024-03-31' AND store_id IN (4100, 10001, 10002)
