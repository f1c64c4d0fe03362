WITH numbers AS (
    SELECT customer_id,
           COLUMNS(['age', 'revenue', 'lifetime_value', 'support_tickets', 'first_response_hours',
                    'retention_days', 'engagement', 'transactions_per_month', 'satisfaction_score',
                    'churn'])::DOUBLE
    FROM crm_customers
), cells AS (
    UNPIVOT numbers ON COLUMNS(* EXCLUDE (customer_id))
)
SELECT a.name AS feature_a, b.name AS feature_b, count(*) AS pairs,
       corr(a.value, b.value) AS pearson,
       row_number() OVER (ORDER BY round(pearson, 12) DESC, a.name, b.name)::INT AS strong_rank
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.name < b.name
GROUP BY a.name, b.name
HAVING isfinite(pearson) AND abs(pearson) > 0.7
QUALIFY strong_rank <= 10
