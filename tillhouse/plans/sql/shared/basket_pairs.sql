-- Both orders of every two products that share a basket.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
FROM basket_items a JOIN basket_items b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY ALL
