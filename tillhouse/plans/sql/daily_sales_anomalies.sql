WITH days AS (
    SELECT store_id, sale_date, isodow(sale_date) AS weekday, sum(amount)::DECIMAL(36, 4) AS sales
    FROM pos_lines
    WHERE store_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(sales) OVER (PARTITION BY store_id, weekday) AS usual FROM days
), spread AS (
    SELECT *, median(abs(sales - usual)) OVER peers AS deviation, count(*) OVER peers AS peer_count
    FROM centred
    WINDOW peers AS (PARTITION BY store_id, weekday)
)
SELECT store_id, sale_date, sales::DOUBLE AS revenue, usual::DOUBLE AS usual_revenue,
       deviation::DOUBLE AS usual_deviation
FROM spread
WHERE peer_count >= 6 AND deviation > 0 AND abs(sales - usual) > 5 * deviation
