WITH stages AS (
    SELECT date_trunc('month', created_at)::DATE AS cohort_month,
           list_position(['signup_completed', 'email_entered', 'password_created', 'email_verified',
                          'payment_added', 'first_purchase'], stage) AS stage_no,
           stage, count(*) AS cohort_size, count(*) FILTER (flag = 1) AS users
    FROM signups
    UNPIVOT INCLUDE NULLS (flag FOR stage IN (signup_completed, email_entered, password_created,
                                              email_verified, payment_added, first_purchase))
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       100 * users / nullif(first(users) OVER funnel, 0) AS pct_of_first,
       100 - 100 * users / nullif(lag(users) OVER funnel, 0) AS drop_pct
FROM stages
WINDOW funnel AS (PARTITION BY cohort_month ORDER BY stage_no)
