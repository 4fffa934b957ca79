SELECT store_id, sale_date, sum(amount)::DOUBLE AS revenue
FROM (FROM till_lines UNION ALL BY NAME FROM till_decoded)
GROUP BY ALL
