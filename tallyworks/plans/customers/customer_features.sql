WITH placed AS (
    SELECT *, max(order_date) OVER () + 1 AS today FROM customer_orders
), buyers AS (
    SELECT customer_id, count(*) AS purchase_count,
           coalesce(sum(round(order_amount * 100)), 0) AS cents,
           today - signup_date AS tenure, today - coalesce(max(order_date), signup_date) AS idle
    FROM crm_customers JOIN placed USING (customer_id)
    GROUP BY customer_id, signup_date, today
), quartiles AS (
    SELECT quantile_cont(cents, [0.25, 0.5, 0.75]) AS cuts FROM buyers
)
SELECT customer_id, purchase_count, cents / 100 AS total_spent,
       if(tenure < 1, 1, tenure)::INT AS days_as_customer,
       if(idle < 1, 1, idle)::INT AS days_since_last_purchase,
       30 * purchase_count / days_as_customer AS transactions_per_month,
       30 * total_spent / days_as_customer AS lifetime_value_per_month,
       total_spent / purchase_count AS avg_spend_per_transaction,
       CASE WHEN transactions_per_month <= 2 THEN 'low'
            WHEN transactions_per_month <= 10 THEN 'medium'
            WHEN transactions_per_month > 10 THEN 'high' END AS engagement_tier,
       'Q' || (1 + (cuts[1] < cents)::INT + (cuts[2] < cents)::INT + (cuts[3] < cents)::INT)
           AS spend_quartile
FROM buyers, quartiles
