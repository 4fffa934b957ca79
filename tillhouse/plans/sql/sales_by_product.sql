SELECT product, sum(sales)::DOUBLE AS total_sales FROM till_mart GROUP BY ALL
