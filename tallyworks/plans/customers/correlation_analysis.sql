WITH numbers AS (
    SELECT customer_id,
           COLUMNS(['age', 'revenue', 'lifetime_value', 'support_tickets', 'first_response_hours',
                    'retention_days', 'engagement', 'transactions_per_month', 'satisfaction_score',
                    'churn'])::DOUBLE
    FROM crm_customers
), features AS (
    SELECT column_name AS name FROM (DESCRIBE crm_customers)
    WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND name <> 'customer_id'
), cells AS (
    UNPIVOT numbers ON COLUMNS(* EXCLUDE (customer_id))
), points AS (
    SELECT a.name AS feature_a, b.name AS feature_b, a.value AS x, b.value AS y,
           rank() OVER (pair ORDER BY a.value) + count(*) OVER (pair ORDER BY a.value) AS x_rank,
           rank() OVER (pair ORDER BY b.value) + count(*) OVER (pair ORDER BY b.value) AS y_rank
    FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.name < b.name
    WINDOW pair AS (PARTITION BY a.name, b.name)
), matrix AS (
    SELECT a.name AS feature_a, b.name AS feature_b, count(x) AS pairs,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
           if(pearson IS NULL, NULL, corr(x_rank, y_rank)) AS spearman
    FROM features a JOIN features b ON a.name < b.name
    LEFT JOIN points ON points.feature_a = a.name AND points.feature_b = b.name
    GROUP BY a.name, b.name
), strong AS (
    SELECT feature_a, feature_b,
           row_number() OVER (ORDER BY round(pearson, 12) DESC, feature_a, feature_b)::INT
               AS strong_rank
    FROM matrix WHERE abs(pearson) > 0.7
    QUALIFY strong_rank <= 10
)
SELECT * FROM matrix LEFT JOIN strong USING (feature_a, feature_b)
