WITH sales AS (
    SELECT TRY_CAST(regexp_extract(store_id, '^ *([0-9]{1,9}) *$', 1) AS INT) AS store_id,
           product_name AS name, sale_date, quantity, amount, true AS is_wide
    FROM pos_lines
    UNION ALL
    SELECT store_id, product, sale_date, quantity, amount, false FROM till_lines
)
SELECT store_id,
       nullif(trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n\xa0]+', ' ', 'g'), ' '), '')
           AS product,
       sale_date, sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales,
       count(*) FILTER (is_wide) AS wide_rows, count(*) FILTER (NOT is_wide) AS narrow_rows
FROM sales
GROUP BY ALL
