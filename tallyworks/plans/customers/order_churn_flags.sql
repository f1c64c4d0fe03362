SELECT o.order_id, o.customer_id, o.order_date,
       count(*) FILTER (other.order_date < o.order_date) AS prior_orders,
       coalesce(sum(other.order_amount::DECIMAL(18, 2))
                FILTER (other.order_date < o.order_date), 0)::DOUBLE AS lifetime_value,
       coalesce(sum(other.order_amount::DECIMAL(18, 2))
                FILTER (o.order_date - other.order_date BETWEEN 1 AND 30), 0)::DOUBLE AS revenue_30d,
       (min(o.order_date - other.order_date) FILTER (other.order_date < o.order_date))::INT
           AS days_since_order,
       if(o.order_date + 90 > (SELECT max(order_date) FROM customer_orders), NULL,
          NOT bool_or(other.order_date - o.order_date BETWEEN 1 AND 90))::INT AS has_churned_90d
FROM customer_orders o JOIN customer_orders other USING (customer_id)
WHERE o.order_date IS NOT NULL
GROUP BY o.order_id, o.customer_id, o.order_date
