SELECT sale_date, sum(sales)::DOUBLE AS total_sales
FROM till_mart
GROUP BY ALL
ORDER BY sale_date NULLS FIRST
