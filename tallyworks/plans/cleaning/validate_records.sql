WITH dated AS (
    SELECT row_no, age, price, customer_id, email, phone,
           try_cast(regexp_extract(regexp_replace(
               COLUMNS(['birth_date', 'start_date', 'end_date']), '^0000', 'none'
           ), '^\d{4}-\d\d?-\d\d?$') AS DATE)
    FROM intake_records
)
SELECT row_no,
       (age BETWEEN 0 AND 150) IS TRUE AS valid_age,
       (price >= 0) IS TRUE AS valid_price,
       (birth_date BETWEEN DATE '1920-01-01' AND DATE '2025-03-21') IS TRUE AS valid_date,
       customer_id IS NOT NULL AS valid_customer_id,
       email IS NOT NULL AS valid_email,
       contains(email, '@') IS TRUE AS valid_email_format,
       regexp_full_match(phone, '[0-9]{10}') IS TRUE AS valid_phone,
       (end_date >= start_date) IS TRUE AS valid_date_order,
       valid_age AND valid_price AND valid_customer_id AND valid_email_format AND valid_date_order
           AS passes_all_checks
FROM dated
