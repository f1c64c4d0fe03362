WITH planned AS (
    SELECT customer_type, coalesce(revenue, 0) AS revenue,
           coalesce(list_position(['Starter', 'Pro', 'Enterprise', 'Add-on'], product), 5) AS plan
    FROM crm_customers WHERE customer_type IS NOT NULL AND product IS NOT NULL
)
SELECT customer_type,
       fsum(revenue) FILTER (plan = 1) AS starter_revenue,
       nullif(count(*) FILTER (plan = 1), 0) AS starter_customers,
       fsum(revenue) FILTER (plan = 2) AS pro_revenue,
       nullif(count(*) FILTER (plan = 2), 0) AS pro_customers,
       fsum(revenue) FILTER (plan = 3) AS enterprise_revenue,
       nullif(count(*) FILTER (plan = 3), 0) AS enterprise_customers,
       fsum(revenue) FILTER (plan = 4) AS add_on_revenue,
       nullif(count(*) FILTER (plan = 4), 0) AS add_on_customers,
       fsum(revenue) FILTER (plan = 5) AS other_revenue,
       nullif(count(*) FILTER (plan = 5), 0) AS other_customers
FROM planned
GROUP BY customer_type
