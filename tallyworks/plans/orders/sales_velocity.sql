WITH completed AS (
    SELECT order_date AS day, order_id, order_amount::DECIMAL(18, 2) AS billed
    FROM customer_orders WHERE order_status = 'completed'
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM completed
), daily AS (
    SELECT day, count(order_id) AS orders, coalesce(sum(billed), 0) AS billed
    FROM calendar LEFT JOIN completed USING (day)
    GROUP BY day
)
SELECT day, orders, billed::DOUBLE AS revenue,
       sum(billed) OVER period::DOUBLE AS revenue_30d,
       avg(orders) OVER period AS orders_per_day
FROM daily
WINDOW period AS (ORDER BY day ROWS 29 PRECEDING)
