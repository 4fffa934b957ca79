WITH RECURSIVE namings AS (
    SELECT DISTINCT product_id, nullif(product_name, '') AS name
    FROM pos_transactions
    WHERE product_id <> ''
), reach AS (
    SELECT product_id, product_id AS reached FROM namings
    UNION
    SELECT reach.product_id, twin.product_id
    FROM reach
    JOIN namings own ON own.product_id = reach.reached
    JOIN namings twin ON twin.name = own.name
)
SELECT product_id, group_id, count(*) OVER members AS group_size,
       (sum(lines) OVER members)::BIGINT AS group_rows
FROM (SELECT product_id, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS lines FROM pos_transactions GROUP BY ALL) USING (product_id)
WINDOW members AS (PARTITION BY group_id)
