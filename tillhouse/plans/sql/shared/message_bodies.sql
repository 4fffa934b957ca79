-- Every message of every topic. The body is null unless the payload is a JSON object.
WITH texts AS (
    SELECT *, TRY(decode(payload)) AS text
    FROM (
        SELECT 'pos_messages' AS topic, * FROM pos_messages
        UNION ALL SELECT 'till_messages', * FROM till_messages
        UNION ALL SELECT 'inventory_messages', * FROM inventory_messages
    )
)
SELECT topic, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, payload,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM texts
