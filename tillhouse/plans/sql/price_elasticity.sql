WITH points AS (
    SELECT product_id, ln(sum(unit_price * quantity) / sum(quantity)) AS x, ln(sum(quantity)) AS y
    FROM pos_lines
    WHERE product_id IS NOT NULL AND sale_date BETWEEN '2024-01-08' AND '2024-03-31'
      AND quantity BETWEEN 1 AND 1000 AND isfinite(unit_price) AND unit_price > 0
    GROUP BY product_id, sale_date
)
SELECT product_id, count(*) AS day_count,
       if(abs(regr_slope(y, x)) < 1e-9, 0, regr_slope(y, x)) AS elasticity,
       if(abs(regr_intercept(y, x)) < 1e-9, 0, regr_intercept(y, x)) AS intercept
FROM points
GROUP BY product_id
HAVING day_count >= 10 AND var_pop(x) > 0.0001
