WITH totals AS (
    SELECT count(if(COLUMNS(* EXCLUDE (user_id, created_at, email_verified_at, first_purchase_at))
                    = 1, 1, NULL))
    FROM signups
)
SELECT list_position(['signup_completed', 'email_entered', 'password_created', 'email_verified',
                      'payment_added', 'first_purchase'], stage) AS stage_no,
       stage, users, 100 * users / (SELECT nullif(signup_completed, 0) FROM totals) AS pct_of_first
FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME stage VALUE users)
