WITH traded AS (
    SELECT store_id, sale_date, sum(amount) AS sales
    FROM till_lines
    WHERE store_id IS NOT NULL AND sale_date BETWEEN '2024-01-08' AND '2024-03-31'
    GROUP BY ALL
), calendar AS (
    SELECT store_id, DATE '2024-01-08' + unnest(range(84))::INT AS sale_date
    FROM (SELECT DISTINCT store_id FROM traded)
), filled AS (
    SELECT store_id, sale_date, coalesce(sales, 0) AS sales
    FROM calendar LEFT JOIN traded USING (store_id, sale_date)
)
SELECT store_id, sale_date, sales::DOUBLE AS revenue,
       if(sale_date >= '2024-01-14', avg(sales) OVER (days ROWS 6 PRECEDING), NULL) AS average_7d,
       (sales - lag(sales, 7) OVER days)::DOUBLE AS week_change,
       (sum(sales) OVER (PARTITION BY store_id, month(sale_date) ORDER BY sale_date))::DOUBLE
           AS month_to_date
FROM filled
WINDOW days AS (PARTITION BY store_id ORDER BY sale_date)
