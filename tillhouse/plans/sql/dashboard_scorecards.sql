SELECT sum(sales)::DOUBLE AS total_sales, sum(units)::BIGINT AS total_quantity,
       count(DISTINCT store_id) AS total_stores
FROM till_mart
