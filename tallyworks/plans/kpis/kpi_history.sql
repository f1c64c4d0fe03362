WITH calendar AS (
    SELECT unnest(generate_series(
               min(transaction_date)::DATE, max(transaction_date)::DATE, INTERVAL 1 DAY
           ))::DATE AS day
    FROM payments
), paid AS (
    SELECT customer_id, transaction_date::DATE AS paid_on, amount::DECIMAL(18, 2) AS amount,
           min(paid_on) OVER (PARTITION BY customer_id) AS first_on
    FROM payments WHERE payment_status = 'Success'
), seen AS (
    SELECT day, customer_id,
           bool_or(day - paid_on < 30) AS active, bool_or(day - paid_on >= 30) AS earlier,
           bool_or(day - first_on < 30) AS fresh, sum(amount) FILTER (day - paid_on < 30) AS spent
    FROM calendar LEFT JOIN paid ON paid_on BETWEEN day - 59 AND day
    GROUP BY day, customer_id
)
SELECT day,
       count(customer_id) FILTER (active) AS active_customers,
       count(customer_id) FILTER (earlier) AS prior_customers,
       count(customer_id) FILTER (earlier AND NOT active) AS churned_customers,
       coalesce(churned_customers / nullif(prior_customers, 0), 0) AS churn_rate,
       count(customer_id) FILTER (fresh) AS new_customers,
       coalesce(sum(spent), 0)::DOUBLE AS revenue_30d
FROM seen
GROUP BY day
