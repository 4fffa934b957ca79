WITH viewed AS (
    SELECT 'all' AS view_name, * FROM till_mart
    UNION ALL
    SELECT 'picked', * FROM till_mart
    WHERE sale_date BETWEEN '2024-02-01' AND '2024-02-29' AND store_id IN (4100, 10001, 10002)
), cards AS (
    SELECT view_name, sum(sales) AS sales, sum(units) AS units, count(DISTINCT store_id) AS stores
    FROM (VALUES ('all'), ('picked')) AS views(view_name) LEFT JOIN viewed USING (view_name)
    GROUP BY ALL
), widgets AS (
    SELECT 'daily_breakdown' AS widget, * FROM viewed
    UNION ALL BY NAME SELECT 'total_sales' AS widget, view_name, sales FROM cards
    UNION ALL BY NAME SELECT 'total_units' AS widget, view_name, units FROM cards
    UNION ALL BY NAME SELECT 'total_stores' AS widget, view_name, stores FROM cards
    UNION ALL BY NAME
    SELECT 'sales_over_time' AS widget, view_name, sale_date, sum(sales) AS sales
    FROM viewed GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sales_by_product' AS widget, view_name, product, sum(sales) AS sales
    FROM viewed GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sales_by_store' AS widget, view_name, store_id, sum(sales) AS sales
    FROM viewed GROUP BY ALL
)
SELECT view_name, widget, sale_date, store_id, product, units::BIGINT AS total_quantity,
       sales::DOUBLE AS total_sales, stores AS total_stores
FROM widgets
