WITH sets AS (
    SELECT * EXCLUDE (row_no), min(row_no) AS oldest, max(row_no) AS newest, count(*) AS copies
    FROM intake_records GROUP BY ALL
)
SELECT 'first' AS keep, oldest AS row_no, customer_id, transaction_date, amount, copies FROM sets
UNION ALL SELECT 'last', newest, customer_id, transaction_date, amount, copies FROM sets
UNION ALL SELECT 'none', oldest, customer_id, transaction_date, amount, copies FROM sets
WHERE copies = 1
