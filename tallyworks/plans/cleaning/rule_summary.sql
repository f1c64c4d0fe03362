WITH dated AS (
    SELECT age, price, customer_id, email,
           try_cast(regexp_extract(regexp_replace(
               COLUMNS(['start_date', 'end_date']), '^0000', 'none'
           ), '^\d{4}-\d\d?-\d\d?$') AS DATE)
    FROM intake_records
), flags AS (
    SELECT age BETWEEN 0 AND 150 AS valid_age,
           price >= 0 AS valid_price,
           customer_id IS NOT NULL AS valid_customer_id,
           contains(email, '@') AS valid_email_format,
           end_date >= start_date AS valid_date_order,
           valid_age AND valid_price AND valid_customer_id AND valid_email_format
               AND valid_date_order AS passes_all_checks
    FROM dated
), passes AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM flags)
    ON COLUMNS(*) INTO NAME rule VALUE passed
)
SELECT rule, passed, n - passed AS failed, 100 * passed / nullif(n, 0) AS pass_pct
FROM passes, (SELECT count(*) AS n FROM flags)
