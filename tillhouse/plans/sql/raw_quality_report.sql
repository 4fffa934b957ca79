WITH priced AS (
    SELECT *, TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 2))::DECIMAL(38, 2) * quantity AS line
    FROM pos_lines
)
SELECT store_id, sale_date AS event_date, count(*) AS row_count,
       count(*) - count(DISTINCT priced) AS repeated_rows,
       count(DISTINCT nullif(transaction_id, '')) AS distinct_ids,
       count(*) FILTER (coalesce(product_id, '') = '') AS missing_product,
       count(*) FILTER (line IS NULL OR amount IS NULL) AS missing_number,
       count(*) FILTER (line <> amount) AS wrong_total
FROM priced
GROUP BY store_id, sale_date
