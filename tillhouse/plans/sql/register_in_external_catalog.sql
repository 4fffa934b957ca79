SELECT 'shared.pos_transactions' AS table_name, sale_date AS partition_date, count(*) AS row_count
FROM pos_lines
GROUP BY sale_date
UNION ALL
SELECT 'shared.daily_sales_summary', sale_date, count(*)
FROM (SELECT DISTINCT store_id, sale_date, product_id, product_name, category FROM pos_lines)
GROUP BY sale_date
