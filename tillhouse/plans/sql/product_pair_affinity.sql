WITH singles AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL)
SELECT product_a, product_b, pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets * (SELECT max(basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM basket_pairs
JOIN singles a ON a.product_id = product_a
JOIN singles b ON b.product_id = product_b
WHERE product_a < product_b AND pair_baskets >= 3
