WITH counted AS (
    SELECT product_id, count(*) AS n, count(*) FILTER (quantity < 0) AS return_count,
           coalesce(-sum(amount) FILTER (quantity < 0), 0)::DOUBLE AS refunded,
           return_count / n AS p, 1.96::DOUBLE AS z
    FROM pos_lines
    WHERE product_id <> '' AND quantity <> 0
    GROUP BY product_id
)
SELECT product_id, n AS line_count, return_count, refunded, p AS return_rate,
       if(p = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                    / (1 + z * z / n)) AS assured_rate
FROM counted
