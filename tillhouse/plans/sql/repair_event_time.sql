WITH repaired AS (
    SELECT store_id, product, quantity, price, total_amount, time_text,
           CASE WHEN regexp_full_match(
               time_text,
               '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
           ) THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END
           - coalesce(TRY_CAST(regexp_extract(time_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
           + coalesce(TRY_CAST(regexp_extract(time_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
               AS event_time
    FROM till_transactions
    WHERE till_transactions.event_time IS NULL
)
SELECT *, event_time::DATE AS event_date FROM repaired
