SELECT store_id, sale_date, sum(sales)::DOUBLE AS revenue
FROM till_mart
GROUP BY ALL
ORDER BY sale_date DESC NULLS LAST, store_id NULLS LAST
