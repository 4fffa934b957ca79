WITH RECURSIVE nodes AS (
    SELECT product_a AS product_id, count(*) AS linked_products, sum(pair_baskets) AS strength,
           1 / count(*) OVER () AS even_share
    FROM basket_pairs
    GROUP BY product_a
), scores AS (
    SELECT 0 AS step, product_id, even_share AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 * even_share + 0.85 * sum(score * pair_baskets / strength)
    FROM scores JOIN nodes USING (product_id) JOIN basket_pairs ON product_a = product_id
    WHERE step < 10
    GROUP BY step, product_b, even_share
)
SELECT product_id, linked_products, score FROM scores JOIN nodes USING (product_id) WHERE step = 10
