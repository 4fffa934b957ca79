SELECT store_id, product, sale_date, units AS total_quantity, sales::DOUBLE AS total_sales
FROM till_mart
