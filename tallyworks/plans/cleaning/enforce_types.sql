WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d?-\d\d?')
                 AND transaction_date >= '0001'
                THEN try_cast(transaction_date AS DATE) END AS bought,
           CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d?-\d\d?')
                 AND signup_date >= '0001'
                THEN try_cast(signup_date AS DATE) END AS joined,
           try_cast(regexp_extract(translate(amount, '$,', ''),
               '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS number,
           CASE WHEN isfinite(number) THEN number END AS paid,
           CASE WHEN is_active IN ('yes', 'y', 'true', '1') THEN true
                WHEN is_active IN ('no', 'n', 'false', '0') THEN false END AS active
    FROM intake_records
)
SELECT row_no, bought AS transaction_date, joined AS signup_date, paid AS amount,
       active AS is_active,
       (typed.transaction_date IS NOT NULL AND bought IS NULL)::INT
           + (typed.signup_date IS NOT NULL AND joined IS NULL)::INT
           + (typed.amount IS NOT NULL AND paid IS NULL)::INT
           + (typed.is_active IS NOT NULL AND active IS NULL)::INT AS lost_values
FROM typed
