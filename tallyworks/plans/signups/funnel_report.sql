WITH totals AS (
    SELECT count(if(COLUMNS(* EXCLUDE (user_id, created_at, email_verified_at, first_purchase_at))
                    = 1, 1, NULL))
    FROM signups
), stages AS (
    SELECT *, list_position(['signup_completed', 'email_entered', 'password_created',
                             'email_verified', 'payment_added', 'first_purchase'], stage) AS number
    FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME stage VALUE users)
)
SELECT a.number AS step_no, a.stage AS from_stage, b.stage AS to_stage,
       a.users AS users_before, b.users AS users_after, a.users - b.users AS users_lost,
       100 * b.users / nullif(a.users, 0) AS completion_pct,
       100 * users_lost / nullif(a.users, 0) AS drop_pct,
       100 * b.users / (SELECT nullif(signup_completed, 0) FROM totals) AS pct_of_first,
       100 * users_lost::DOUBLE AS revenue_lost,
       if(revenue_lost > 100000, 'HIGH', 'MEDIUM') AS priority,
       row_number() OVER (ORDER BY revenue_lost DESC, drop_pct DESC NULLS LAST, a.number)::INT
           AS impact_rank,
       if(impact_rank = 1, revenue_lost / 10, NULL) AS recoverable_revenue
FROM stages a JOIN stages b ON b.number = a.number + 1
