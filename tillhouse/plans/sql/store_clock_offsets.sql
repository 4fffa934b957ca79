WITH leads AS (
    SELECT if(topic = 'pos_messages', store_id, store_number::VARCHAR) AS store,
           epoch_us(if(topic = 'pos_messages', wide_time, narrow_time)) - epoch_us(broker_time)
               AS lead
    FROM message_values
    WHERE store IS NOT NULL AND lead IS NOT NULL
), pooled AS (
    SELECT list_sort(list(lead))[(count(*) + 1) // 2] AS median FROM leads
)
SELECT store AS store_id, count(*) AS message_count,
       list_sort(list(lead))[(message_count + 1) // 2] AS median_lead_us,
       greatest(median_lead_us - any_value(median), 0) AS offset_us,
       count(*) FILTER (lead > 0) AS ahead_count,
       list_sort(list(lead) FILTER (lead > 0))[(ahead_count + 1) // 2] AS ahead_lead_us
FROM leads, pooled
GROUP BY store
