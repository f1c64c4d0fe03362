WITH monthly AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
           bool_or(order_amount > 0) AS spent
    FROM customer_orders GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(
               min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH
           ))::DATE AS month
    FROM monthly
)
SELECT calendar.month,
       count(earlier.customer_id) AS previous_customers,
       count(later.customer_id) AS retained,
       previous_customers - retained AS churned,
       coalesce(churned / nullif(previous_customers, 0), 0) AS churn_rate
FROM calendar
LEFT JOIN monthly earlier ON earlier.spent AND earlier.month + INTERVAL 1 MONTH = calendar.month
LEFT JOIN monthly later ON later.customer_id = earlier.customer_id AND later.month = calendar.month
GROUP BY calendar.month
