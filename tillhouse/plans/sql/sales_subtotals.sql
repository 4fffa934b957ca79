SELECT grouping(store_id, category, sale_month)::INT AS total_level, store_id, category, sale_month,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales,
       count(*) AS transaction_count, count(DISTINCT nullif(customer_id, '')) AS customer_count
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM pos_lines)
GROUP BY CUBE (store_id, category, sale_month)
HAVING count(*) > 0
