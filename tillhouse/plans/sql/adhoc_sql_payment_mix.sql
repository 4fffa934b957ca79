SELECT store_id, payment_method, count(*) AS transaction_count,
       sum(amount)::DOUBLE AS total_sales,
       (sum(sum(amount)) OVER (PARTITION BY store_id))::DOUBLE AS store_sales,
       total_sales / nullif(store_sales, 0) AS sales_share
FROM pos_lines
WHERE sale_date BETWEEN '2024-03-01' AND '2024-03-31' AND store_id IS NOT NULL
GROUP BY store_id, payment_method
