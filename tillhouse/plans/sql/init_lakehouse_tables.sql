SELECT 'raw.pos_transactions' AS table_name, *,
       (SELECT count(*) FROM pos_transactions) AS table_rows
FROM (VALUES
    ('transaction_id', 'string'), ('store_id', 'string'), ('event_time', 'timestamp'),
    ('product_id', 'string'), ('product_name', 'string'), ('category', 'string'),
    ('quantity', 'int'), ('unit_price', 'double'), ('total_amount', 'double'),
    ('payment_method', 'string'), ('customer_id', 'string')
) AS raw(column_name, data_type)
UNION ALL
SELECT 'marts.daily_sales_summary', *, 0
FROM (VALUES
    ('store_id', 'string'), ('sale_date', 'date'), ('product_id', 'string'),
    ('product_name', 'string'), ('category', 'string'), ('total_quantity', 'bigint'),
    ('total_sales', 'double'), ('transaction_count', 'bigint')
) AS mart(column_name, data_type)
