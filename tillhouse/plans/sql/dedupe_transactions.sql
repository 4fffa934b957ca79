SELECT * EXCLUDE (sale_date, amount), count(*) OVER (PARTITION BY transaction_id) AS copies
FROM pos_lines
WHERE transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_time DESC, store_id DESC, product_id DESC, product_name DESC, category DESC,
             quantity DESC, unit_price DESC, total_amount DESC, payment_method DESC,
             customer_id DESC
) = 1
UNION ALL
SELECT * EXCLUDE (sale_date, amount), 1 FROM pos_lines WHERE coalesce(transaction_id, '') = ''
