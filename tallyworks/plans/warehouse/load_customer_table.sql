SELECT customer_type,
       count(*) AS customers,
       round(sum(round(lifetime_value * 100)) / count(lifetime_value)) / 100 AS avg_ltv,
       sum(revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       round(100 * sum(support_tickets) / count(support_tickets)) / 100 AS avg_tickets
FROM crm_customers
GROUP BY customer_type
