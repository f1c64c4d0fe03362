WITH sizes AS (
    SELECT count(*) AS row_count,
           (SELECT count(*)
            FROM (SELECT DISTINCT * EXCLUDE (row_no, customer_id) FROM intake_records)) AS different
    FROM intake_records
)
SELECT row_count, row_count - different AS duplicate_count,
       coalesce(100 * duplicate_count / nullif(row_count, 0), 0) AS duplicate_pct
FROM sizes
