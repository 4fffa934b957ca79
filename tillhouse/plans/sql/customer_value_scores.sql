WITH customers AS (
    SELECT customer_id, (DATE '2024-04-01' - max(sale_date))::INT AS recency_days,
           count(DISTINCT sale_date) AS active_days, coalesce(sum(amount), 0) AS spend,
           count(*) OVER () AS population
    FROM pos_lines
    WHERE quantity > 0 AND customer_id <> '' AND event_time < '2024-04-01'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, active_days, spend::DOUBLE AS total_spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // population)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // population)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // population)::INT AS spend_score
FROM customers
