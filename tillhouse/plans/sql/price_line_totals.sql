SELECT store_id, product, event_time, quantity, exact_price::DOUBLE AS unit_price,
       (exact_price::DECIMAL(38, 2) * quantity)::DOUBLE AS line_total,
       (amount - exact_price::DECIMAL(38, 2) * quantity)::DOUBLE AS difference
FROM till_lines
