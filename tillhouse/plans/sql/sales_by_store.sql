SELECT store_id, sum(sales)::DOUBLE AS total_sales
FROM till_mart
WHERE sale_date >= '2024-02-01'
GROUP BY ALL
