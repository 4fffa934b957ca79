WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('week', sale_date)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM pos_lines
    WHERE quantity > 0 AND customer_id <> '' AND sale_date BETWEEN '2024-01-08' AND '2024-03-31'
)
SELECT cohort_week, number::INT AS week_number, count(DISTINCT customer_id) AS cohort_size,
       count(*) FILTER (week - cohort_week = 7 * number) AS active_customers,
       active_customers / cohort_size AS retention
FROM visits, range(12) AS weeks(number)
WHERE DATE '2024-03-31' - cohort_week >= 7 * number
GROUP BY cohort_week, number
