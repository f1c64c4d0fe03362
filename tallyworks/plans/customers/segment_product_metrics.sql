SELECT customer_type, product,
       coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue, count(*) AS customers
FROM crm_customers
WHERE customer_type IS NOT NULL AND product IS NOT NULL
GROUP BY customer_type, product
