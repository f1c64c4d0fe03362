WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM intake_records)
    ON COLUMNS(*) INTO NAME column_name VALUE present
), totals AS (
    SELECT count(*) AS n,
           count(signup_date) - count(*) FILTER (
               try_cast(regexp_extract(signup_date, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
               >= DATE '0001-01-01') AS bad_dates
    FROM intake_records
), expected(column_name, expected_type) AS (
    VALUES ('customer_id', 'integer'), ('email', 'text'), ('signup_date', 'date')
)
SELECT column_name, expected_type, replace(lower(column_type), 'varchar', 'string') AS stored_type,
       n - present AS null_count,
       if(expected_type = 'date', bad_dates, 0) AS bad_values,
       CASE WHEN expected_type IS NULL THEN 'extra' WHEN bad_values > 0 THEN 'bad_values'
            ELSE 'ok' END AS status
FROM (DESCRIBE intake_records) JOIN filled USING (column_name)
LEFT JOIN expected USING (column_name), totals
