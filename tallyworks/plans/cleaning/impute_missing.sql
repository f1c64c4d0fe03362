WITH kept AS (
    SELECT * FROM intake_records WHERE customer_id IS NOT NULL AND email IS NOT NULL
), commonest AS (
    SELECT product_category FROM kept WHERE product_category IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT row_no, customer_id,
       coalesce(price, (SELECT median(price) FROM kept)) AS price,
       coalesce(product_category, (FROM commonest)) AS product_category,
       last_value(status_date IGNORE NULLS) OVER (ORDER BY row_no) AS status_date
FROM kept
