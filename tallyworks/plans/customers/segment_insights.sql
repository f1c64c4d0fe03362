WITH segments AS (
    SELECT customer_type AS segment, count(*) AS customer_count, avg(churn) AS churn_rate,
           avg(support_tickets) AS avg_support_tickets,
           coalesce(sum(revenue::DECIMAL(18, 2)), 0) AS earned
    FROM crm_customers WHERE customer_type IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (earned), earned::DOUBLE AS total_revenue,
       100 * total_revenue / nullif(sum(earned) OVER (), 0) AS revenue_contribution,
       CASE WHEN churn_rate IS NOT NULL
            THEN rank() OVER (ORDER BY churn_rate NULLS LAST)
                 + (count(*) OVER (PARTITION BY churn_rate) - 1) / 2 END AS churn_rank,
       CASE WHEN churn_rate > 0.10 THEN 'high_priority' WHEN churn_rate < 0.02 THEN 'healthy'
            ELSE 'monitor' END AS action
FROM segments
