SELECT store_id, week_start,
       (row_number() OVER (
           PARTITION BY store_id, week_start ORDER BY sum(amount) DESC, product_id
       ))::INT AS sales_rank,
       product_id, sum(amount)::DOUBLE AS total_sales
FROM (SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start, product_id, amount
      FROM pos_lines)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY store_id, week_start, product_id
QUALIFY sales_rank <= 10
