WITH days AS (
    SELECT store_id, product, sale_date, sum(quantity)::DOUBLE AS size,
           (sale_date - lag(sale_date, 1, DATE '2024-01-07')
               OVER (PARTITION BY store_id, product ORDER BY sale_date))::DOUBLE AS gap
    FROM till_lines
    WHERE store_id IS NOT NULL AND product IS NOT NULL AND quantity BETWEEN 1 AND 1000
      AND sale_date BETWEEN '2024-01-08' AND '2024-03-31'
    GROUP BY store_id, product, sale_date
)
SELECT store_id, product, count(*) AS demand_days,
       list_reduce(list(size ORDER BY sale_date), lambda a, b: 0.9 * a + 0.1 * b) AS smoothed_size,
       list_reduce(list(gap ORDER BY sale_date), lambda a, b: 0.9 * a + 0.1 * b)
           AS smoothed_interval,
       smoothed_size / smoothed_interval AS daily_demand
FROM days
GROUP BY store_id, product
