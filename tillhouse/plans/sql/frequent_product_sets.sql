WITH RECURSIVE total AS (SELECT max(basket) AS baskets FROM basket_items),
occurrences AS (
    SELECT basket, [product_id] AS product_ids FROM basket_items
    UNION ALL
    SELECT basket, list_append(product_ids, product_id) AS grown
    FROM occurrences JOIN basket_items USING (basket), total
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, baskets / 2000)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS basket_count,
       count(*) / any_value(baskets) AS support
FROM occurrences, total
WHERE len(product_ids) > 1
GROUP BY product_ids
