WITH dated AS (
    SELECT *,
           try_cast(regexp_extract(regexp_replace(
               COLUMNS('(start|end)_date'), '^0000', 'none'
           ), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS "term_\1"
    FROM intake_records
)
SELECT row_no, age, price, customer_id, email, start_date, end_date,
       (age BETWEEN 0 AND 150) IS TRUE AS valid_age,
       (price >= 0) IS TRUE AS valid_price,
       customer_id IS NOT NULL AS valid_customer_id,
       contains(email, '@') IS TRUE AS valid_email_format,
       (term_end >= term_start) IS TRUE AS valid_date_order
FROM dated
WHERE NOT (valid_age AND valid_price AND valid_customer_id AND valid_email_format
           AND valid_date_order)
