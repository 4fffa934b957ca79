-- The keys of all three shapes, each null unless its value has the right JSON type.
WITH typed AS (
    SELECT *,
           body ->> 'transaction_id' AS transaction_id,
           body ->> 'store_id' AS store_id,
           body ->> 'event_time' AS wide_time_text,
           body ->> 'timestamp' AS time_text,
           body ->> 'product' AS product,
           body ->> 'product_id' AS product_id,
           body ->> 'product_name' AS product_name,
           body ->> 'category' AS category,
           body ->> 'payment_method' AS payment_method,
           body ->> 'customer_id' AS customer_id,
           TRY_CAST(regexp_extract(body -> 'store_id', '^-?\d+$') AS INT) AS store_number,
           TRY_CAST(regexp_extract(body -> 'quantity', '^-?\d+$') AS INT) AS quantity,
           TRY_CAST(regexp_extract(body -> 'new_stock_level', '^-?\d+$') AS INT) AS new_stock_level,
           TRY_CAST(regexp_extract(body -> 'price', '^-?\d.*') AS DOUBLE) AS price,
           TRY_CAST(regexp_extract(body -> 'unit_price', '^-?\d.*') AS DOUBLE) AS unit_price,
           TRY_CAST(regexp_extract(body -> 'total_amount', '^-?\d.*') AS DOUBLE) AS total_amount
    FROM message_bodies
), instants AS (
    SELECT text,
           TRY_CAST(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
           - coalesce(TRY_CAST(regexp_extract(text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
           + coalesce(TRY_CAST(regexp_extract(text, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
               AS instant
    FROM (SELECT wide_time_text AS text FROM typed UNION SELECT time_text FROM typed)
    WHERE regexp_full_match(
        text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
    )
)
SELECT typed.*, wide.instant AS wide_time, narrow.instant AS narrow_time
FROM typed
LEFT JOIN instants wide ON wide.text = wide_time_text
LEFT JOIN instants narrow ON narrow.text = time_text
