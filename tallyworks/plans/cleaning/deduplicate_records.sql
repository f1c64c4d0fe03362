WITH described AS (
    SELECT *,
           (19 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]))::INT AS null_fields,
           row_no > min(row_no) OVER (
               PARTITION BY customer_id, customer_name, email, phone, age, birth_date, city,
                            customer_segment, product_category, transaction_date, amount, price,
                            is_active, signup_date, start_date, end_date, status_date, notes
           ) AS is_copy
    FROM intake_records
)
SELECT row_no, customer_id, transaction_date, email, amount, null_fields,
       count(*) OVER purchase - 1 AS rows_removed,
       count(*) FILTER (is_copy) OVER purchase AS exact_copies
FROM described
WINDOW purchase AS (PARTITION BY customer_id, transaction_date)
QUALIFY row_number() OVER (purchase ORDER BY null_fields, row_no) = 1
