SELECT topic, date_trunc('hour', broker_time) AS hour_start, count(*) AS message_count,
       count(*) - count(body) AS unreadable_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS total_bytes,
       coalesce(max(octet_length(payload)), 0) AS largest_bytes
FROM message_bodies
GROUP BY ALL
