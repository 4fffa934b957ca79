SELECT store_id, lag(event_time) OVER (PARTITION BY store_id ORDER BY event_time) AS gap_start,
       event_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM pos_lines
WHERE store_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY gap_hours > 12
