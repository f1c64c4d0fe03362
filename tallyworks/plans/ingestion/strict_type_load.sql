WITH cells(table_name, column_name, present, result) AS (
    SELECT 'signups', flag, true, (reached != 0)::VARCHAR
    FROM (UNPIVOT signups
          ON signup_completed, email_entered, password_created, email_verified, payment_added,
             first_purchase
          INTO NAME flag VALUE reached)
    UNION ALL
    SELECT 'signups', 'created_at', created_at IS NOT NULL, created_at::DATE::VARCHAR FROM signups
    UNION ALL
    SELECT 'crm_customers', 'churn', churn IS NOT NULL, (churn != 0)::VARCHAR FROM crm_customers
    UNION ALL
    SELECT 'crm_customers', 'age', age IS NOT NULL, try_cast(age AS INT)::VARCHAR FROM crm_customers
    UNION ALL
    SELECT 'crm_customers', 'revenue', revenue IS NOT NULL,
           try_cast(revenue AS DECIMAL(18, 2))::VARCHAR
    FROM crm_customers
    UNION ALL
    SELECT 'order_feed', 'amount', amount IS NOT NULL,
           if(regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(amount AS DOUBLE)),
              (try_cast(amount AS DOUBLE) + 0.0)::VARCHAR, NULL)
    FROM order_feed
    UNION ALL
    SELECT 'order_feed', 'date', date IS NOT NULL,
           if(regexp_full_match(date, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND date >= '0001',
              try_strptime(date, '%Y-%m-%d %H:%M:%S')::VARCHAR, NULL)
    FROM order_feed
), declared(table_name, column_name, target_type) AS (
    VALUES ('signups', 'signup_completed', 'boolean'), ('signups', 'email_entered', 'boolean'),
           ('signups', 'password_created', 'boolean'), ('signups', 'email_verified', 'boolean'),
           ('signups', 'payment_added', 'boolean'), ('signups', 'first_purchase', 'boolean'),
           ('signups', 'created_at', 'date'), ('crm_customers', 'churn', 'boolean'),
           ('crm_customers', 'age', 'int'), ('crm_customers', 'revenue', 'decimal(18,2)'),
           ('crm_customers', 'email', 'string'), ('order_feed', 'amount', 'double'),
           ('order_feed', 'date', 'timestamp_ntz')
), counts AS (
    SELECT table_name, column_name, target_type, count(result) AS converted,
           count(*) FILTER (present AND result IS NULL) AS failed,
           count(DISTINCT result) AS distinct_values
    FROM declared LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, target_type,
       CASE WHEN table_name = 'crm_customers'
                 AND column_name NOT IN (SELECT column_name FROM (DESCRIBE crm_customers))
            THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'success' END AS status,
       converted, failed, distinct_values,
       max(failed) OVER (PARTITION BY table_name) = 0 AS published
FROM counts
