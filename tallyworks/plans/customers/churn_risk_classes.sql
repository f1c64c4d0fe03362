WITH seen AS (
    SELECT customer_id, support_tickets,
           (SELECT max(order_date) + 1 FROM customer_orders)
               - coalesce(max(order_date), signup_date) AS idle
    FROM crm_customers LEFT JOIN customer_orders USING (customer_id)
    GROUP BY customer_id, support_tickets, signup_date
)
SELECT customer_id, if(idle < 1, 1, idle)::INT AS days_since_last_purchase, support_tickets,
       CASE WHEN idle <= 30 THEN 0 WHEN idle <= 90 THEN 1 ELSE 2 END
           + CASE WHEN support_tickets > 5 THEN 2 WHEN support_tickets > 2 THEN 1 ELSE 0 END
           AS risk_points,
       ['low', 'low', 'medium', 'medium', 'high'][risk_points + 1] AS churn_risk
FROM seen
