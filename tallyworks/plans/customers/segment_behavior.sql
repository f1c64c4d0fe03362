WITH segments AS (
    SELECT customer_type AS segment, count(*) AS customers,
           100 * count(*) / sum(count(*)) OVER () AS base_pct,
           avg(lifetime_value::DECIMAL(18, 2)) AS avg_ltv, avg(churn) AS churn_rate,
           avg(support_tickets) AS avg_tickets, avg(retention_days) AS avg_retention
    FROM crm_customers WHERE customer_type IS NOT NULL GROUP BY 1
)
SELECT *,
       CASE WHEN avg_ltv IS NOT NULL
            THEN rank() OVER (ORDER BY avg_ltv DESC NULLS LAST)
                 + (count(*) OVER (PARTITION BY avg_ltv) - 1) // 2 END::INT AS ltv_rank,
       CASE WHEN churn_rate IS NOT NULL
            THEN rank() OVER (ORDER BY churn_rate NULLS LAST)
                 + (count(*) OVER (PARTITION BY churn_rate) - 1) // 2 END::INT AS churn_rank,
       avg_ltv IS NOT NULL
           AND row_number() OVER (ORDER BY avg_ltv DESC NULLS LAST, segment) = 1 AS highest_value,
       churn_rate IS NOT NULL
           AND row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, segment) = 1
           AS highest_churn,
       avg_retention IS NOT NULL
           AND row_number() OVER (ORDER BY avg_retention DESC NULLS LAST, segment) = 1
           AS best_retention
FROM segments
