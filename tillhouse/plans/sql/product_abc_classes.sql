WITH earning AS (
    SELECT product_id, sum(amount) AS sales
    FROM pos_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING sales > 0
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(sales) OVER best AS so_far,
           sum(sales) OVER () AS overall
    FROM earning
    WINDOW best AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, sales::DOUBLE AS total_sales, sales_rank,
       so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - sales) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - sales) * 100 < overall * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
