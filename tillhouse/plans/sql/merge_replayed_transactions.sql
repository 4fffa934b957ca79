WITH latest AS (
    SELECT * EXCLUDE (msg_offset, broker_time, sale_date, amount)
    FROM pos_decoded
    WHERE transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset DESC) = 1
)
SELECT * EXCLUDE (sale_date, amount), 'kept' AS merge_action
FROM pos_lines ANTI JOIN latest USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN pos_lines USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN pos_lines USING (transaction_id)
