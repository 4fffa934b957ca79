SELECT store_id, sale_date, count(*) AS message_count, count(*) FILTER (late) AS late_count,
       coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS on_time_sales,
       coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_sales,
       max(broker_time) AS last_arrival
FROM (SELECT *, broker_time >= sale_date + INTERVAL 25 HOUR AS late FROM pos_decoded)
WHERE event_time IS NOT NULL
GROUP BY ALL
